-- uses: symbol_mention_monitor, quotes_typed
WITH prices AS (
    SELECT ticker, last(quote ORDER BY datetime, msg_offset) AS quote, max(datetime) AS quote_time
    FROM quotes_typed WHERE status = 'ok' GROUP BY ticker
), talk AS (
    SELECT symbol AS ticker, count(*) AS mentions, max(created_est) AS last_mention,
           sum(weight) AS heat, sum(weight * sentiment) / sum(weight) AS sentiment
    FROM (SELECT *, pow(0.5, date_diff('second', created_est, max(created_est) OVER (PARTITION BY symbol)) / 3600)
                        AS weight
          FROM symbol_mention_monitor)
    GROUP BY symbol
)
SELECT ticker, quote, quote_time, coalesce(mentions, 0) AS mentions, last_mention, heat, sentiment
FROM prices FULL JOIN talk USING (ticker)
