-- uses: download_observations
WITH polls AS (
    SELECT run_date, polled_at, max(datetime) AS newest FROM download_observations GROUP BY ALL
), marks AS (
    SELECT polled_at,
           greatest(run_date + TIME '09:30:00',
                    (SELECT max(newest) FROM polls AS earlier
                     WHERE earlier.run_date = polls.run_date AND earlier.polled_at < polls.polled_at)) AS mark
    FROM polls
)
SELECT run_date, (dense_rank() OVER (PARTITION BY run_date ORDER BY polled_at))::INTEGER AS file_no,
       datetime, ticker, close AS quote,
       year(datetime)::INTEGER AS year, month(datetime)::INTEGER AS month, day(datetime)::INTEGER AS day,
       hour(datetime)::INTEGER AS hour, minute(datetime)::INTEGER AS minute, second(datetime)::INTEGER AS second
FROM download_observations JOIN marks USING (polled_at)
WHERE datetime > mark
