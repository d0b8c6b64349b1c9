-- uses: scored_comments, symbol_list_load
SELECT lower(ltrim(written, '$')) AS word,
       count(DISTINCT id) AS comments,
       count(DISTINCT id) FILTER (regexp_full_match(written, '\$[A-Za-z]{1,5}')) AS tagged_comments,
       count(DISTINCT id) FILTER (written = upper(written)) AS upper_comments,
       bool_or(lower(ltrim(written, '$')) IN (SELECT ticker FROM symbol_list_load)) AS listed,
       bool_or(lower(ltrim(written, '$')) IN (SELECT lower(stop_words.word) FROM stop_words)) AS stop_word
FROM (SELECT id, unnest(regexp_extract_all(prose, '\$?[A-Za-z0-9_]+')) AS written FROM scored_comments)
GROUP BY 1
HAVING listed OR tagged_comments > 0
