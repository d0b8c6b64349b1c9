-- uses: mention_asof_quote
SELECT id, based.ticker, horizon_minutes, created_est, sentiment, base_quote,
       CASE WHEN datetime >= later - INTERVAL 60 SECOND THEN quote END AS later_quote,
       later_quote / base_quote - 1 AS forward_return
FROM (SELECT *, created_est + to_minutes(horizon_minutes) AS later
      FROM (SELECT id, ticker, created_est, sentiment, quote AS base_quote, unnest([5, 30, 60]) AS horizon_minutes
            FROM mention_asof_quote JOIN symbol_mentions USING (id, ticker, created_est)
            WHERE age_seconds <= 60)) AS based
ASOF LEFT JOIN quote_bars AS bars ON bars.ticker = based.ticker AND datetime <= later
