-- uses: comments_typed
SELECT id, author, created_est, score, permalink, body, msg_offset
FROM comments_typed
WHERE status = 'ok'
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY id)
