-- The rows of ticker_co_mentions in both directions.
-- uses: ticker_co_mentions
SELECT ticker_a AS ticker, ticker_b AS neighbour, together, jaccard FROM ticker_co_mentions
UNION ALL
SELECT ticker_b, ticker_a, together, jaccard FROM ticker_co_mentions
