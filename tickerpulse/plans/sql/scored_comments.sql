-- The current comments with their tokens and sentiment.
-- uses: comments_current, body_scores
SELECT id, author, created_est, score, permalink, body, prose, tokens, final, sentiment
FROM comments_current JOIN body_scores ON text = coalesce(body, '')
