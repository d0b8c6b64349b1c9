-- The non-blank lines of each quote file, numbered from 1, with their fields; an empty field is null.
SELECT file_path, line_no,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field[2:], '"$', ''), '""', '"')
                    ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT file_path, [line FOR line IN string_split_regex(content, '\r?\n') IF trim(line) != ''] AS lines
            FROM quote_files))
