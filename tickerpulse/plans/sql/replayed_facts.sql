-- A replay gives exactly what the stream gives.
-- uses: comment_quote_stream
SELECT * FROM comment_quote_stream
