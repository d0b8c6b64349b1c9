-- uses: quote_download_load
WITH polls AS (
    SELECT run_date, ticker, polled_at, max(datetime) AS newest FROM download_observations GROUP BY ALL
), marks AS (
    SELECT ticker, polled_at,
           greatest(run_date + TIME '09:30:00',
                    max(newest) OVER (PARTITION BY run_date, ticker ORDER BY polled_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM polls
)
SELECT run_date, ticker, datetime, polled_at, max(close) AS quote, count(file_no) = 0 AS recovered
FROM download_observations
JOIN marks USING (ticker, polled_at)
LEFT JOIN quote_download_load USING (run_date, ticker, datetime)
WHERE datetime > mark
GROUP BY run_date, ticker, datetime, polled_at
