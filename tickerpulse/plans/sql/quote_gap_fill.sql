-- uses: quote_bars
WITH bars AS (SELECT *, datetime::DATE AS date FROM quote_bars)
SELECT grid.ticker, minute_start, quote, datetime AS quote_time,
       date_diff('second', datetime, minute_start) AS age_seconds, coalesce(age_seconds > 0, false) AS carried
FROM (SELECT ticker, date, date + TIME '09:30:00' + to_minutes(unnest(range(390))) AS minute_start
      FROM (SELECT DISTINCT ticker, date FROM bars)) AS grid
ASOF LEFT JOIN bars ON bars.ticker = grid.ticker AND bars.date = grid.date AND datetime <= minute_start
