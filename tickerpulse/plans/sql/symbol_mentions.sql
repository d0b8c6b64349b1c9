-- uses: comment_words, symbol_list_load
SELECT id, ticker, author, created_est, score, occurrences, sentiment
FROM scored_comments JOIN comment_words USING (id) JOIN symbol_list_load ON ticker = token
