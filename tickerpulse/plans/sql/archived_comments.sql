-- Every API record with its New York time.
SELECT seq, id, author,
       timezone('America/New_York', to_timestamp(floor(created_utc))) AS created_est,
       score, permalink, body
FROM forum_comments
