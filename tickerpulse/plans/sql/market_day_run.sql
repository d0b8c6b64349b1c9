-- uses: archived_comments, body_scores, quote_feed_run
WITH words AS (
    SELECT id, author, created_est, score, permalink, body, final, sentiment, unnest(tokens) AS token
    FROM archived_comments JOIN body_scores ON text = body
    WHERE created_est::DATE IN (SELECT polled_at::DATE FROM quote_downloads WHERE isodow(polled_at) <= 5)
      AND created_est::TIME >= TIME '09:30:00'
)
SELECT id, author, created_est, score, permalink, body, final, datetime, ticker, quote::FLOAT AS quote,
       year, month, day, hour, minute, second, sentiment::FLOAT AS sentiment
FROM words
JOIN quote_feed_run ON ticker = token AND datetime BETWEEN created_est - INTERVAL 60 SECOND AND created_est
WHERE isodow(run_date) <= 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, year, month, day, hour
    ORDER BY created_est DESC, id DESC, score DESC NULLS LAST, body DESC,
             author DESC NULLS LAST, permalink DESC NULLS LAST, datetime DESC, quote DESC)
