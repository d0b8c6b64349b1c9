-- uses: quote_file_lines
SELECT CAST(json_merge_patch('{}', json_object(
           'datetime', fields[1], 'ticker', fields[2], 'quote', fields[3],
           'year', fields[4], 'month', fields[5], 'day', fields[6],
           'hour', fields[7], 'minute', fields[8], 'second', fields[9])) AS VARCHAR) AS value
FROM quote_file_lines
WHERE line_no > 1
