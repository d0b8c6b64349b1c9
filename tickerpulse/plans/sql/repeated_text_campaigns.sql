-- uses: symbol_mentions
SELECT created_est::DATE AS campaign_date, final, count(*) AS comments, count(DISTINCT author) AS authors,
       min(created_est) AS first_at, max(created_est) AS last_at, tickers, sentiment
FROM scored_comments
JOIN (SELECT id, list(ticker ORDER BY ticker) AS tickers FROM symbol_mentions GROUP BY id) USING (id)
WHERE len(tokens) >= 8
GROUP BY ALL
HAVING authors >= 3
