-- uses: quote_download_load
WITH stops AS (
    SELECT run_date, min(file_no) AS last_file
    FROM (SELECT run_date, file_no, max(datetime) AS mark FROM quote_download_load GROUP BY ALL)
    WHERE strftime(mark, '%H:%M') IN ('15:59', '16:00')
    GROUP BY run_date
)
SELECT run_date, date_trunc('second', datetime) AS datetime, ticker, quote, year, month, day, hour, minute, second,
       last_file IS NOT NULL AS stopped_at_close
FROM quote_download_load LEFT JOIN stops USING (run_date)
WHERE last_file IS NULL OR file_no <= last_file
