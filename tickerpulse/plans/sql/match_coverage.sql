-- uses: mention_asof_quote
WITH classed AS (
    SELECT created_est::DATE AS mention_date, ticker,
           CASE WHEN age_seconds <= 60 THEN 'matched'
                WHEN isodow(created_est) > 5 OR created_est::TIME NOT BETWEEN '09:30:00' AND '16:00:00' THEN 'closed'
                WHEN NOT EXISTS (SELECT 1 FROM quote_bars AS bars
                                 WHERE bars.ticker = priced.ticker AND datetime::DATE = created_est::DATE)
                    THEN 'not_quoted'
                ELSE 'gap' END AS class
    FROM mention_asof_quote AS priced
)
SELECT mention_date, ticker, count(*) AS mentions,
       count(*) FILTER (class = 'matched') AS matched, count(*) FILTER (class = 'closed') AS market_closed,
       count(*) FILTER (class = 'not_quoted') AS not_quoted, count(*) FILTER (class = 'gap') AS quote_gap,
       count(*) FILTER (class = 'matched') / count(*) AS match_rate
FROM classed
GROUP BY mention_date, ticker
