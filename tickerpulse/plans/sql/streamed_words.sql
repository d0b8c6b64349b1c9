-- One row per valid comment message and distinct token.
-- uses: body_scores
SELECT msg_offset, id, author, created_est, score, permalink, body, final, sentiment,
       unnest(list_distinct(tokens)) AS token
FROM comments_typed JOIN body_scores ON text = body
WHERE status = 'ok'
