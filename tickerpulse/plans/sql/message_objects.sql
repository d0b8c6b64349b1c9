-- The messages of both topics with their JSON object, which is null for a malformed one.
SELECT topic, msg_offset, appended_at,
       CASE WHEN json_valid(decode(value)) THEN
           CASE WHEN json_type(decode(value)) = 'OBJECT' THEN decode(value) END
       END AS object
FROM (SELECT 'comments' AS topic, * FROM comment_topic UNION ALL SELECT 'stocks', * FROM quote_topic)
