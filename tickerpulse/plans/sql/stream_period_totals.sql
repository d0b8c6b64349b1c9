-- uses: symbol_mention_monitor
SELECT unit, date_trunc(unit, created_est)::DATE AS period_start, symbol,
       count(*) AS mentions, avg(sentiment) AS mean_sentiment, max(created_est) AS last_mention
FROM (SELECT *, unnest(['day', 'week', 'month']) AS unit FROM symbol_mention_monitor)
GROUP BY ALL
