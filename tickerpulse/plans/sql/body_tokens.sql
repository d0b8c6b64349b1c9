-- Each distinct body of the archive and the topic with its tokens. `text` is the body, or '' for null.
-- uses: comments_typed
WITH cleaned AS (
    SELECT text,
           regexp_replace(regexp_replace(text, '@[^ \t\n\v\f\r]+', '', 'g'), 'http[^ \t\n\v\f\r]+', '', 'g') AS prose,
           regexp_replace(prose, '[^A-Za-z0-9_]+', ' ', 'g') AS processed_text,
           (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM (SELECT coalesce(body, '') AS text FROM forum_comments
          UNION SELECT coalesce(body, '') FROM comments_typed)
)
SELECT text, prose, processed_text,
       [word FOR word IN string_split(lower(processed_text), ' ') IF word != '' AND NOT list_contains(stop_list, word)]
           AS tokens,
       coalesce(array_to_string(tokens, ' '), '') AS final
FROM cleaned
