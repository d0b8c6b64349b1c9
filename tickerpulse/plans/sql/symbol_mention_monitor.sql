-- uses: streamed_words, symbol_list_load
SELECT DISTINCT id, author, created_est, score, permalink, body, final, ticker AS symbol, name, sector, venue, sentiment
FROM streamed_words JOIN symbol_list_load ON ticker = token
