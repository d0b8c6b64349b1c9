-- uses: text_preprocess
WITH RECURSIVE places AS (
    SELECT final, tokens, generate_subscripts(tokens, 1) AS place
    FROM (SELECT DISTINCT final, tokens FROM body_tokens)
), longest AS (
    SELECT hash(final) AS text, place, token, valence, len(words) AS length
    FROM places
    JOIN (SELECT *, string_split(token, ' ') AS words FROM sentiment_lexicon WHERE len(token) > 1)
        ON tokens[place] = words[1] AND tokens[place:place + len(words) - 1] = words
    QUALIFY len(words) = max(len(words)) OVER (PARTITION BY hash(final), place)
), taken AS (
    SELECT * FROM longest QUALIFY place = min(place) OVER (PARTITION BY text)
    UNION ALL
    SELECT next.* FROM taken JOIN longest AS next ON next.text = taken.text AND next.place >= taken.place + taken.length
    QUALIFY next.place = min(next.place) OVER (PARTITION BY next.text)
)
SELECT seq, id, coalesce(list(token ORDER BY place) FILTER (length > 1), []) AS idioms, count(token) AS hits,
       coalesce(round(sum(valence) / sqrt(pow(sum(valence), 2) + 15), 4), 0) + 0 AS sentiment
FROM text_preprocess LEFT JOIN taken ON text = hash(final)
GROUP BY seq, id
