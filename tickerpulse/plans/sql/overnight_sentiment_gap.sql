-- uses: symbol_mentions, quote_bars
WITH gaps AS (
    SELECT ticker, datetime::DATE AS open_date, lag(datetime) OVER series AS close_time,
           lag(quote) OVER series AS close_quote, datetime AS open_time, quote AS open_quote
    FROM quote_bars
    WINDOW series AS (PARTITION BY ticker ORDER BY datetime)
    QUALIFY close_time::DATE < open_date
)
SELECT gaps.*, open_quote / close_quote - 1 AS gap, count(id) AS mentions, avg(sentiment) AS mean_sentiment
FROM gaps
LEFT JOIN symbol_mentions AS talk ON talk.ticker = gaps.ticker AND created_est > close_time AND created_est < open_time
GROUP BY ALL
