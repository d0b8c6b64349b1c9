-- uses: symbol_mention_monitor, quotes_typed
WITH prices AS (
    SELECT ticker, datetime, arg_max(quote, msg_offset) AS quote
    FROM quotes_typed WHERE status = 'ok' AND quote > 0 GROUP BY ticker, datetime
), jumps AS (
    SELECT *, lag(quote) OVER (PARTITION BY ticker, datetime::DATE ORDER BY datetime) AS previous_quote,
           quote / previous_quote - 1 AS move
    FROM prices
    QUALIFY abs(move) >= 0.01
)
SELECT ticker, datetime, quote, previous_quote, move, count(symbol) AS mentions, avg(sentiment) AS mean_sentiment
FROM jumps
LEFT JOIN symbol_mention_monitor
    ON symbol = ticker AND created_est >= datetime - INTERVAL 900 SECOND AND created_est < datetime
GROUP BY ALL
