-- uses: ticker_co_mentions, quote_candles
WITH gains AS (
    SELECT now.ticker, now.period_start, now.close / earlier.close - 1 AS gain
    FROM quote_candles AS now
    JOIN quote_candles AS earlier
        ON earlier.ticker = now.ticker AND earlier.period_start = now.period_start - INTERVAL 5 MINUTE
    WHERE now.unit = '5min' AND earlier.unit = '5min'
)
SELECT ticker_a, ticker_b, together, count(*) AS periods,
       CASE WHEN max(a.gain) - min(a.gain) >= 1e-9 AND max(b.gain) - min(b.gain) >= 1e-9
            THEN corr(a.gain, b.gain) END AS correlation
FROM ticker_co_mentions
JOIN gains AS a ON a.ticker = ticker_a
JOIN gains AS b ON b.ticker = ticker_b AND b.period_start = a.period_start
WHERE together >= 5
GROUP BY ticker_a, ticker_b, together
HAVING periods >= 10
