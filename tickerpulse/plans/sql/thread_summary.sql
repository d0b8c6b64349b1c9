-- uses: symbol_mentions
WITH threaded AS (
    SELECT *, split_part(permalink[strpos(permalink, '/comments/') + 10:], '/', 1) AS thread
    FROM scored_comments
    WHERE contains(permalink, '/comments/') AND thread != ''
), leaders AS (
    SELECT thread, first(ticker ORDER BY mentions DESC, ticker) AS top_ticker
    FROM (SELECT thread, ticker, count(*) AS mentions FROM threaded JOIN symbol_mentions USING (id) GROUP BY ALL)
    GROUP BY thread
)
SELECT thread, count(*) AS comments, count(DISTINCT author) AS authors,
       min(created_est) AS first_at, max(created_est) AS last_at, avg(sentiment) AS mean_sentiment, top_ticker,
       first(id ORDER BY score DESC NULLS LAST, id) AS top_comment_id
FROM threaded LEFT JOIN leaders USING (thread)
GROUP BY thread, top_ticker
