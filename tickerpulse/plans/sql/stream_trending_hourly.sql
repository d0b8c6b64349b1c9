-- uses: symbol_mention_monitor
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY mentions DESC, symbol))::INTEGER AS position,
       symbol, mentions, mean_sentiment
FROM (SELECT date_trunc('hour', created_est) AS hour_start, symbol,
             count(*) AS mentions, avg(sentiment) AS mean_sentiment
      FROM symbol_mention_monitor GROUP BY ALL)
QUALIFY position <= 10
