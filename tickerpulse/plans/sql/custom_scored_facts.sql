-- uses: comment_quote_stream
WITH balances AS (
    SELECT final, avg(sign(valence))::FLOAT AS balance
    FROM (SELECT final, unnest(string_split(final, ' ')) AS token
          FROM (SELECT DISTINCT final FROM comment_quote_stream))
    JOIN sentiment_lexicon USING (token)
    WHERE valence != 0
    GROUP BY final
)
SELECT facts.* REPLACE (balance AS sentiment) FROM comment_quote_stream AS facts LEFT JOIN balances USING (final)
