-- uses: ticker_links
WITH RECURSIVE nodes AS (
    SELECT ticker, count(*) AS neighbours, sum(together)::BIGINT AS strength, count(*) OVER () AS n
    FROM ticker_links GROUP BY ticker
), steps AS (
    SELECT 0 AS step, ticker, 1 / n AS centrality FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / n + 0.85 * sum(centrality * together / strength)
    FROM steps JOIN nodes USING (ticker) JOIN ticker_links USING (ticker)
    WHERE step < 200
    GROUP BY step, neighbour, n
)
SELECT ticker, neighbours, strength, centrality FROM nodes JOIN steps USING (ticker) WHERE step = 200
