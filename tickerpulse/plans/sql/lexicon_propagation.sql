-- uses: comment_words
WITH RECURSIVE words AS (
    SELECT id, token, valence AS known FROM comment_words LEFT JOIN sentiment_lexicon USING (token) WHERE len(token) > 1
), passes AS (
    SELECT 0 AS pass, token, known, count(*) AS comments, coalesce(known, 0) AS valence FROM words GROUP BY token, known
    UNION ALL
    SELECT pass + 1, token, known, count(*), coalesce(known, avg(comment_value))
    FROM (SELECT pass, token, words.known, avg(valence) OVER (PARTITION BY id) AS comment_value
          FROM passes JOIN words USING (token) WHERE pass < 5)
    GROUP BY pass, token, known
)
SELECT token, comments, valence FROM passes WHERE pass = 5 AND known IS NULL AND comments >= 5
