-- uses: candidate_facts
SELECT comment_offset, quote_offset, id, created_est, ticker, datetime, exact_quote AS quote,
       date_diff('second', datetime, created_est)::INTEGER AS age_seconds
FROM candidate_facts
