-- Every valid comment message with every valid quote message that it could be matched with.
-- uses: streamed_words, quotes_typed
SELECT words.msg_offset AS comment_offset, quotes.msg_offset AS quote_offset, quote AS exact_quote,
       id, author, created_est, score, permalink, body, final, datetime, ticker, quote::FLOAT AS quote,
       year, month, day, hour, minute, second, sentiment::FLOAT AS sentiment
FROM streamed_words AS words
JOIN quotes_typed AS quotes ON ticker = token AND datetime BETWEEN created_est - INTERVAL 60 SECOND AND created_est
WHERE status = 'ok'
