-- uses: message_objects
SELECT msg_offset,
       object ->> 'datetime' AS datetime, object ->> 'ticker' AS ticker, object ->> 'quote' AS quote,
       object ->> 'year' AS year, object ->> 'month' AS month, object ->> 'day' AS day,
       object ->> 'hour' AS hour, object ->> 'minute' AS minute, object ->> 'second' AS second
FROM message_objects
WHERE topic = 'stocks'
