-- uses: symbol_mentions
WITH named AS (SELECT id, ticker, count(*) OVER (PARTITION BY ticker) AS comments FROM symbol_mentions)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS together,
       a.comments AS comments_a, b.comments AS comments_b,
       together / (comments_a + comments_b - together) AS jaccard,
       together * (SELECT count(DISTINCT id) FROM named) / (comments_a * comments_b) AS lift
FROM named AS a JOIN named AS b ON a.id = b.id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.comments, b.comments
