-- uses: typed_quote_texts
SELECT file_path,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND (len(fields) != 9 OR typed.status != 'ok')) AS bad_lines,
       CASE WHEN count(line_no) = 0 THEN 'empty'
            WHEN NOT ends_with(any_value(content), chr(10)) THEN 'cut'
            WHEN arg_min(fields, line_no) IS DISTINCT FROM
                 ['datetime', 'ticker', 'quote', 'year', 'month', 'day', 'hour', 'minute', 'second']
                THEN 'bad_header'
            WHEN data_lines = 0 THEN 'no_rows'
            WHEN bad_lines > 0 THEN 'bad_rows'
            ELSE 'ok' END AS status
FROM quote_files
LEFT JOIN quote_file_lines USING (file_path)
LEFT JOIN typed_quote_texts AS typed ON source = file_path AND place = line_no
GROUP BY file_path
