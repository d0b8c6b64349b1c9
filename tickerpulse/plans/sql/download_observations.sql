-- One row per download row and ticker with a close.
SELECT polled_at::DATE AS run_date, polled_at, datetime, lower(symbol) AS ticker,
       nullif((bar.open ->> symbol)::DOUBLE, 'NaN') AS open,
       nullif((bar.high ->> symbol)::DOUBLE, 'NaN') AS high,
       nullif((bar.low ->> symbol)::DOUBLE, 'NaN') AS low,
       (bar.close ->> symbol)::DOUBLE AS close,
       nullif((bar.adj_close ->> symbol)::DOUBLE, 'NaN') AS adj_close,
       (bar.volume ->> symbol)::BIGINT AS volume
FROM (SELECT polled_at, datetime, unnest(json_keys(to_json(close))) AS symbol,
             to_json(open) AS open, to_json(high) AS high, to_json(low) AS low, to_json(close) AS close,
             to_json(adj_close) AS adj_close, to_json(volume) AS volume
      FROM quote_downloads) AS bar
WHERE NOT isnan((bar.close ->> symbol)::DOUBLE)
