-- The quotes of the topic, the archive and the files, typed by one set of rules.
-- uses: quote_monitor, quote_file_lines
WITH texts AS (
    SELECT 'topic' AS source, msg_offset AS place,
           [datetime, ticker, quote, year, month, day, hour, minute, second] AS f
    FROM quote_monitor
    UNION ALL
    SELECT 'archive', seq, [datetime, ticker, quote, year, month, day, hour, minute, second] FROM quote_rows
    UNION ALL
    SELECT file_path, line_no, list_resize(fields, 9) FROM quote_file_lines
)
SELECT source, place,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                THEN timezone('America/New_York', try_strptime(f[1], '%Y-%m-%d %H:%M:%S%z'))
       END AS datetime,
       nullif(lower(trim(f[2], ' ')), '') AS ticker,
       CASE WHEN regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(f[3] AS DOUBLE))
            THEN try_cast(f[3] AS DOUBLE) END AS quote,
       [CASE WHEN regexp_full_match(part, '[+-]?\d+') THEN try_cast(part AS INTEGER) END FOR part IN f[4:9]] AS parts,
       CASE WHEN datetime IS NULL THEN 'bad_time'
            WHEN ticker IS NULL THEN 'no_ticker'
            WHEN quote IS NULL THEN 'bad_quote'
            WHEN list_count(parts) < 6 THEN 'bad_parts'
            ELSE 'ok' END AS status
FROM texts
