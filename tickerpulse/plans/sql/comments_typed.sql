-- uses: message_objects
SELECT msg_offset,
       object ->> 'id' AS id,
       object ->> 'author' AS author,
       CASE WHEN regexp_full_match(object ->> 'created_est', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(object ->> 'created_est', '%Y-%m-%d %H:%M:%S') END AS created_est,
       CASE WHEN regexp_full_match(object ->> 'score', '[+-]?\d+')
            THEN try_cast(object ->> 'score' AS INTEGER) END AS score,
       object ->> 'permalink' AS permalink,
       object ->> 'body' AS body,
       CASE WHEN object IS NULL THEN 'malformed'
            WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN created_est IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status
FROM message_objects
WHERE topic = 'comments'
