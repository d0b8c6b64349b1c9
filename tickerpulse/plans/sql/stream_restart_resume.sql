-- uses: candidate_facts
WITH early AS (
    SELECT topic, msg_offset FROM message_objects WHERE appended_at < TIMESTAMPTZ '2023-10-02 19:00:00+00'
), marks AS (
    SELECT max(created_est) - INTERVAL 1 HOUR AS mark
    FROM comments_typed JOIN early USING (msg_offset) WHERE topic = 'comments' AND status = 'ok'
    UNION ALL
    SELECT max(datetime) - INTERVAL 2 HOUR
    FROM quotes_typed JOIN early USING (msg_offset) WHERE topic = 'stocks' AND status = 'ok'
), watermark AS (
    SELECT min(coalesce(mark, '-infinity')) FROM marks
)
SELECT * EXCLUDE (comment_offset, quote_offset, exact_quote)
FROM candidate_facts
WHERE (comment_offset IN (SELECT msg_offset FROM early WHERE topic = 'comments') OR created_est > (FROM watermark))
  AND (quote_offset IN (SELECT msg_offset FROM early WHERE topic = 'stocks') OR datetime > (FROM watermark))
QUALIFY 1 = row_number() OVER (PARTITION BY id, author, created_est, score, permalink, body, ticker
                               ORDER BY datetime DESC, quote_offset DESC)
