-- uses: symbol_mentions
WITH firsts AS (
    SELECT * FROM archived_comments QUALIFY seq = min(seq) OVER (PARTITION BY id)
), first_mentions AS (
    SELECT id, ticker, author, created_est, score, count(*) AS occurrences, sentiment
    FROM (SELECT *, unnest(tokens) AS ticker FROM firsts JOIN body_scores ON text = body)
    WHERE ticker IN (SELECT ticker FROM symbol_list_load)
    GROUP BY ALL
)
SELECT id, ticker,
       CASE WHEN was.occurrences IS NULL THEN 'inserted'
            WHEN now.occurrences IS NULL THEN 'deleted'
            WHEN (was.author, was.created_est, was.score, was.occurrences, was.sentiment) IS DISTINCT FROM
                 (now.author, now.created_est, now.score, now.occurrences, now.sentiment) THEN 'updated'
            ELSE 'kept' END AS action,
       was.score AS old_score, now.score AS new_score, was.sentiment AS old_sentiment, now.sentiment AS new_sentiment
FROM first_mentions AS was FULL JOIN symbol_mentions AS now USING (id, ticker)
