-- uses: hourly_table_upsert
SELECT ticker, count(*) AS stored_rows, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       avg(sentiment) AS mean_sentiment,
       last(id ORDER BY year, month, day, hour) AS last_id,
       last(quote ORDER BY year, month, day, hour) AS last_quote
FROM hourly_table_upsert
GROUP BY ticker
