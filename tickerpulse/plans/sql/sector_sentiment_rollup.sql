-- uses: symbol_mentions
SELECT CASE grouping(sector, ticker) WHEN 0 THEN 'ticker' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
       mention_date, sector, ticker, count(*) AS mentions, count(DISTINCT id) AS comments,
       avg(sentiment) AS mean_sentiment, sum(sentiment * votes) / sum(votes) AS weighted_sentiment
FROM (SELECT id, ticker, sentiment, created_est::DATE AS mention_date, coalesce(sector, 'unknown') AS sector,
             CASE WHEN score > 1 THEN score ELSE 1 END AS votes
      FROM symbol_mentions JOIN symbol_list_load USING (ticker))
GROUP BY mention_date, ROLLUP (sector, ticker)
