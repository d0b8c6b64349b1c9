-- uses: candidate_facts
SELECT * EXCLUDE (comment_offset, quote_offset, exact_quote)
FROM candidate_facts
QUALIFY 1 = row_number() OVER (PARTITION BY id, author, created_est, score, permalink, body, ticker
                               ORDER BY datetime DESC, quote_offset DESC)
