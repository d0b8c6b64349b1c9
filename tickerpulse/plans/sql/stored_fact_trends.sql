-- uses: comment_quote_stream
SELECT unit, period_start,
       (row_number() OVER (PARTITION BY unit, period_start ORDER BY facts DESC, ticker))::INTEGER AS position,
       ticker, facts, mean_sentiment, first_quote, last_quote,
       last_quote::DOUBLE / nullif(first_quote, 0) - 1 AS move
FROM (SELECT unit, date_trunc(unit, created_est) AS period_start, ticker, count(*) AS facts,
             avg(sentiment) AS mean_sentiment,
             first(quote ORDER BY datetime, quote) AS first_quote, last(quote ORDER BY datetime, quote) AS last_quote
      FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS unit FROM comment_quote_stream)
      GROUP BY ALL)
QUALIFY position <= 10
