-- uses: archived_comments
SELECT id, author, created_est, score, permalink, body,
       count(*) OVER (PARTITION BY id) AS deliveries,
       count(DISTINCT [body]) OVER (PARTITION BY id) AS versions
FROM archived_comments
QUALIFY seq = max(seq) OVER (PARTITION BY id)
