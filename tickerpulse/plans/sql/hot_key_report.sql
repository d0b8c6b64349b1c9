-- uses: comment_quote_stream
SELECT ticker, count(*) AS facts, count(*) / sum(count(*)) OVER () AS share,
       sum(strlen(body))::BIGINT AS body_bytes,
       count(DISTINCT (year, month, day, hour)) AS stored_rows, facts - stored_rows AS overwritten_rows,
       max(day_facts) AS max_day_facts, max(hour_facts) AS max_hour_facts
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, year, month, day) AS day_facts,
             count(*) OVER (PARTITION BY ticker, year, month, day, hour) AS hour_facts
      FROM comment_quote_stream)
GROUP BY ticker
