-- uses: comments_typed, quotes_typed
WITH messages AS (
    SELECT topic, event_time, date_trunc('hour', timezone('UTC', appended_at)) AS delivery_hour
    FROM (SELECT 'comments' AS topic, msg_offset, created_est AS event_time FROM comments_typed WHERE status = 'ok'
          UNION ALL
          SELECT 'stocks', msg_offset, datetime FROM quotes_typed WHERE status = 'ok')
    JOIN message_objects USING (topic, msg_offset)
), marks AS (
    SELECT hours.delivery_hour,
           max(event_time) FILTER (topic = 'comments') - INTERVAL 1 HOUR AS by_comments,
           max(event_time) FILTER (topic = 'stocks') - INTERVAL 2 HOUR AS by_quotes,
           CASE WHEN by_comments <= by_quotes THEN by_comments WHEN by_quotes < by_comments THEN by_quotes END
               AS watermark
    FROM (SELECT DISTINCT delivery_hour FROM messages) AS hours
    LEFT JOIN messages ON messages.delivery_hour < hours.delivery_hour
    GROUP BY hours.delivery_hour
)
SELECT delivery_hour, watermark,
       count(*) FILTER (topic = 'comments') AS comments,
       count(*) FILTER (topic = 'stocks') AS quotes,
       count(*) FILTER (topic = 'comments' AND event_time <= watermark) AS late_comments,
       count(*) FILTER (topic = 'stocks' AND event_time <= watermark) AS late_quotes
FROM messages JOIN marks USING (delivery_hour)
GROUP BY ALL
