-- uses: symbol_mention_monitor
WITH pauses AS (
    SELECT *,
           date_diff('second', lag(created_est) OVER (PARTITION BY symbol ORDER BY created_est), created_est) AS pause
    FROM symbol_mention_monitor
)
SELECT symbol, min(created_est) AS first_at, max(created_est) AS last_at, count(*) AS mentions,
       count(DISTINCT author) AS authors, avg(sentiment) AS mean_sentiment
FROM (SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY symbol ORDER BY created_est) AS burst FROM pauses)
GROUP BY symbol, burst
HAVING mentions >= 5
