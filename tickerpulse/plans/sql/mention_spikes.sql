-- uses: symbol_mentions
WITH hours AS (
    SELECT ticker, date_trunc('hour', created_est) AS hour_start,
           count(*) AS mentions, count(DISTINCT author) AS authors, avg(sentiment) AS mean_sentiment
    FROM symbol_mentions GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(mentions), 0) FROM hours AS past
               WHERE past.ticker = hours.ticker AND hour(past.hour_start) = hour(hours.hour_start)
                 AND date_diff('day', past.hour_start, hours.hour_start) BETWEEN 1 AND 7) AS week_before
    FROM hours
)
SELECT ticker, hour_start, mentions, week_before / 7 AS baseline, mentions / nullif(baseline, 0) AS ratio,
       authors, mean_sentiment
FROM compared
WHERE mentions >= 5 AND 7 * mentions >= 4 * week_before
  AND hour_start::DATE >= (SELECT min(hour_start)::DATE + 7 FROM hours)
