-- uses: mention_asof_quote
SELECT ticker, look_back, count(*) AS mentions, count(*) FILTER (age_seconds <= look_back) AS matched,
       avg(age_seconds) FILTER (age_seconds <= look_back) AS mean_age_seconds
FROM (SELECT *, unnest([30, 60, 120, 300, 900]) AS look_back FROM mention_asof_quote)
WHERE isodow(created_est) <= 5 AND created_est::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'
GROUP BY ticker, look_back
