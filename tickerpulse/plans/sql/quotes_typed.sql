-- uses: typed_quote_texts
SELECT msg_offset, datetime, ticker, quote,
       parts[1] AS year, parts[2] AS month, parts[3] AS day,
       parts[4] AS hour, parts[5] AS minute, parts[6] AS second,
       CASE WHEN object IS NULL THEN 'malformed' ELSE status END AS status
FROM typed_quote_texts JOIN message_objects ON place = msg_offset
WHERE source = 'topic' AND topic = 'stocks'
