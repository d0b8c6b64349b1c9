-- uses: body_scores
SELECT seq, id, sentiment FROM forum_comments JOIN body_scores ON text = coalesce(body, '')
