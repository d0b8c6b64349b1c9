-- uses: body_tokens
SELECT seq, id, CASE WHEN body IS NOT NULL THEN processed_text END AS processed_text, final,
       list_filter(tokens, lambda word, place: list_position(tokens, word) = place) AS processed_words
FROM forum_comments JOIN body_tokens ON text = coalesce(body, '')
