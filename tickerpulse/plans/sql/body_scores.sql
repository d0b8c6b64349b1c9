-- The rows of body_tokens with their sentiment.
-- uses: body_tokens
WITH words AS (
    SELECT final, unnest(long) AS token, generate_subscripts(long, 1) AS place
    FROM (SELECT DISTINCT final, [word FOR word IN tokens IF len(word) > 1] AS long FROM body_tokens)
), roles AS (
    SELECT final, place,
           CASE WHEN kind IS NULL OR kind = 'negator' THEN valence END AS v0,
           CASE WHEN valence IS NULL THEN kind END AS role,
           token = 'least' AND valence IS NULL AS is_least
    FROM words LEFT JOIN sentiment_lexicon USING (token) LEFT JOIN sentiment_modifiers USING (token)
), context AS (
    SELECT final, place, v0, lag(role, 1) OVER text AS r1, lag(role, 2) OVER text AS r2,
           lag(role, 3) OVER text AS r3, lag(is_least) OVER text AS after_least
    FROM roles
    WINDOW text AS (PARTITION BY final ORDER BY place)
), weighed AS (
    SELECT final, place,
           CASE r1 WHEN 'booster' THEN v0 + if(v0 < 0, -1, 1) * 0.293e0
                   WHEN 'dampener' THEN v0 - if(v0 < 0, -1, 1) * 0.293e0
                   WHEN 'negator' THEN v0 * -0.74 ELSE v0 END AS v1,
           CASE r2 WHEN 'booster' THEN v1 + if(v1 < 0, -1, 1) * 0.293e0 * 0.95
                   WHEN 'dampener' THEN v1 - if(v1 < 0, -1, 1) * 0.293e0 * 0.95
                   WHEN 'negator' THEN v1 * -0.74 ELSE v1 END AS v2,
           CASE r3 WHEN 'booster' THEN v2 + if(v2 < 0, -1, 1) * 0.293e0 * 0.9
                   WHEN 'dampener' THEN v2 - if(v2 < 0, -1, 1) * 0.293e0 * 0.9
                   WHEN 'negator' THEN v2 * -0.74 ELSE v2 END AS v3,
           if(after_least, v3 * -0.74, v3) AS v
    FROM context
    WHERE v0 IS NOT NULL
)
SELECT body_tokens.*, coalesce(round(total / sqrt(total * total + 15), 4), 0) + 0 AS sentiment
FROM body_tokens
LEFT JOIN (SELECT final, sum(v ORDER BY place) AS total FROM weighed GROUP BY final) USING (final)
