-- uses: symbol_mentions, quote_candles
SELECT ticker, date_diff('hour', hour_start, period_start)::INTEGER AS lag_hours, count(*) AS pairs,
       CASE WHEN max(mood) - min(mood) >= 1e-9 AND max(gain) - min(gain) >= 1e-9
            THEN corr(mood, gain) END AS correlation
FROM (SELECT ticker, date_trunc('hour', created_est) AS hour_start, avg(sentiment) AS mood
      FROM symbol_mentions GROUP BY ALL)
JOIN (SELECT ticker, period_start, close / open - 1 AS gain FROM quote_candles WHERE unit = 'hour' AND bars >= 2)
    USING (ticker)
WHERE abs(date_diff('hour', hour_start, period_start)) <= 3
GROUP BY ticker, lag_hours
HAVING pairs >= 3
