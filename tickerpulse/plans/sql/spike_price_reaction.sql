-- uses: mention_spikes, quote_candles
WITH moves AS (
    SELECT ticker, period_start, close / open - 1 AS hour_return,
           hour_return - avg(hour_return) OVER (PARTITION BY period_start) AS excess_return
    FROM quote_candles WHERE unit = 'hour' AND bars >= 2
)
SELECT ticker, hour_start, date_diff('hour', hour_start, period_start)::INT AS offset_hours,
       mentions, mean_sentiment, hour_return, excess_return
FROM mention_spikes JOIN moves USING (ticker)
WHERE abs(offset_hours) <= 2
