-- uses: archived_comments
SELECT id AS key,
       CAST(json_object('id', id, 'author', author, 'created_est', created_est::VARCHAR, 'score', score,
                        'permalink', permalink, 'body', body) AS VARCHAR) AS value,
       id, author, created_est::VARCHAR AS created_est, score, permalink, body
FROM archived_comments
WHERE archived_comments.created_est >= TIMESTAMP '2023-10-09 09:30:00'
