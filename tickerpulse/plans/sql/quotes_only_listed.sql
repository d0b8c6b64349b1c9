-- uses: symbol_list_load
SELECT seq, datetime, listed.ticker, quote
FROM quote_rows JOIN symbol_list_load AS listed ON listed.ticker = lower(trim(quote_rows.ticker, ' '))
