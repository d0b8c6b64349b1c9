-- One row per current comment and distinct token.
-- uses: scored_comments
SELECT id, token, count(*) AS occurrences
FROM (SELECT id, unnest(tokens) AS token FROM scored_comments)
GROUP BY id, token
