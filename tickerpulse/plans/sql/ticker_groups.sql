-- uses: ticker_links
WITH RECURSIVE counts AS (
    SELECT ticker, count(*) AS mentions FROM symbol_mentions GROUP BY ticker
), reach AS (
    SELECT ticker, ticker AS reached FROM counts
    UNION
    SELECT neighbour, reached FROM reach JOIN ticker_links USING (ticker) WHERE together >= 2 AND jaccard >= 0.05
)
SELECT ticker, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(mentions) OVER (PARTITION BY group_id))::BIGINT AS group_mentions
FROM counts JOIN (SELECT ticker, min(reached) AS group_id FROM reach GROUP BY ticker) USING (ticker)
