-- uses: symbol_mentions
WITH hours AS (
    SELECT ticker, date_trunc('hour', created_est) AS hour_start, count(*) AS n, sum(sentiment) AS total
    FROM symbol_mentions GROUP BY ALL
), grid AS (
    SELECT ticker, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY ticker
)
SELECT ticker, hour_start, coalesce(n, 0) AS mentions, total / n AS mean_sentiment,
       coalesce(n, 0) - lag(coalesce(n, 0)) OVER (PARTITION BY ticker ORDER BY hour_start) AS mentions_change,
       coalesce(sum(n) OVER last_day, 0)::BIGINT AS mentions_24h,
       sum(total) OVER last_day / sum(n) OVER last_day AS sentiment_24h
FROM grid LEFT JOIN hours USING (ticker, hour_start)
WINDOW last_day AS (PARTITION BY ticker ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
