-- uses: comment_words, symbol_list_load
SELECT token, sum(occurrences)::BIGINT AS occurrences, count(*) AS comments, count(DISTINCT author) AS authors,
       min(created_est) AS first_seen, token IN (SELECT ticker FROM symbol_list_load) AS listed, valence
FROM comment_words JOIN scored_comments USING (id) LEFT JOIN sentiment_lexicon USING (token)
GROUP BY token, valence
