-- uses: quote_bars
SELECT *, date_diff('second', mark, shared_mark) AS behind_seconds,
       strftime(mark, '%H:%M') IN ('15:59', '16:00') AS at_close,
       strftime(shared_mark, '%H:%M') IN ('15:59', '16:00') AS shared_at_close
FROM (SELECT datetime::DATE AS quote_date, ticker, max(datetime) AS mark FROM quote_bars GROUP BY ALL)
JOIN (SELECT datetime::DATE AS quote_date, max(datetime) AS shared_mark FROM quote_bars GROUP BY ALL)
    USING (quote_date)
