-- Every token of an archived delivery that has an entry in the lexicon.
-- uses: body_tokens
SELECT seq, token, valence
FROM (SELECT seq, unnest(tokens) AS token FROM forum_comments JOIN body_tokens ON text = body)
JOIN sentiment_lexicon USING (token)
