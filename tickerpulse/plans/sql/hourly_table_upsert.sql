-- uses: comment_quote_stream
SELECT *
FROM comment_quote_stream
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, year, month, day, hour
    ORDER BY created_est DESC, id DESC, score DESC NULLS LAST, body DESC,
             author DESC NULLS LAST, permalink DESC NULLS LAST)
