-- uses: symbol_mention_monitor
SELECT symbol, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS mentions,
       count(*) FILTER (sentiment >= 0.05) AS positive, count(*) FILTER (sentiment <= -0.05) AS negative,
       avg(sentiment) AS mean_sentiment
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, created_est) - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM symbol_mention_monitor)
GROUP BY symbol, window_start
