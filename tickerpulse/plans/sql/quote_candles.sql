-- uses: quote_bars
SELECT unit, ticker, time_bucket(to_minutes(length), datetime) AS period_start,
       arg_min(quote, datetime) AS open, max(quote) AS high, min(quote) AS low, arg_max(quote, datetime) AS close,
       count(*) AS bars
FROM (SELECT *, unnest(['5min', 'hour', 'day']) AS unit, unnest([5, 60, 1440]) AS length FROM quote_bars)
GROUP BY ALL
