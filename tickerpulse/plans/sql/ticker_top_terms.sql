-- uses: symbol_mentions
WITH terms AS (
    SELECT id, token AS term, count(*) OVER (PARTITION BY token) AS term_comments
    FROM comment_words
    WHERE len(token) > 1 AND NOT regexp_full_match(token, '\d+') AND token NOT IN (SELECT ticker FROM symbol_list_load)
), weighed AS (
    SELECT ticker, term, count(*) AS together, term_comments, together * together / term_comments AS weight
    FROM symbol_mentions JOIN terms USING (id)
    GROUP BY ticker, term, term_comments
    HAVING together >= 3
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY weight DESC, term))::INTEGER AS position,
       term, together, term_comments, weight
FROM weighed
QUALIFY position <= 10
