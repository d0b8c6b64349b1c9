-- uses: symbol_mentions
WITH voices AS (
    SELECT created_est::DATE AS mention_date, ticker, author, count(*) AS posts, avg(sentiment) AS mood
    FROM symbol_mentions WHERE author IS NOT NULL GROUP BY ALL
)
SELECT mention_date, (row_number() OVER (PARTITION BY mention_date ORDER BY count(*) DESC, ticker))::INT AS position,
       ticker, count(*) AS authors, sum(posts)::BIGINT AS mentions, max(posts) / sum(posts) AS loudest_share,
       avg(mood) AS mean_sentiment
FROM voices
GROUP BY mention_date, ticker
QUALIFY position <= 10
