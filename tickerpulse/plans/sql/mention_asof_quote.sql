-- uses: symbol_mentions, quote_bars
SELECT id, mentions.ticker, created_est, datetime AS quote_time, quote,
       date_diff('second', datetime, created_est) AS age_seconds
FROM symbol_mentions AS mentions
ASOF LEFT JOIN quote_bars AS bars ON bars.ticker = mentions.ticker AND datetime <= created_est
