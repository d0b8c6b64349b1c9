-- uses: symbol_mentions
SELECT unit, period_start, (row_number() OVER (period ORDER BY mentions DESC, ticker))::INTEGER AS position,
       ticker, mentions, authors, mentions / sum(mentions) OVER period AS share, mean_sentiment
FROM (SELECT unit, date_trunc(unit, created_est) AS period_start, ticker,
             count(*) AS mentions, count(DISTINCT author) AS authors, avg(sentiment) AS mean_sentiment
      FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS unit FROM symbol_mentions)
      GROUP BY ALL)
WINDOW period AS (PARTITION BY unit, period_start)
QUALIFY position <= 10
