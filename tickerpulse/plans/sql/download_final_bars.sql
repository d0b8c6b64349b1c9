-- uses: download_observations
SELECT ticker, datetime, open, high, low, close, adj_close, volume,
       min(polled_at) OVER bar AS first_polled_at,
       count(DISTINCT close) OVER bar AS versions
FROM download_observations
WINDOW bar AS (PARTITION BY ticker, datetime)
QUALIFY 1 = row_number() OVER (
    bar ORDER BY polled_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC, adj_close DESC NULLS LAST, volume DESC NULLS LAST)
