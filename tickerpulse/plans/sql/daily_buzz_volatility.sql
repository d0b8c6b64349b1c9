-- uses: symbol_mentions, quote_bars
WITH talk AS (
    SELECT ticker, created_est::DATE AS market_date, list(sentiment) AS moods FROM symbol_mentions GROUP BY ALL
), days AS (
    SELECT ticker, datetime::DATE AS market_date, list(quote ORDER BY datetime) AS quotes FROM quote_bars GROUP BY ALL
)
SELECT ticker, market_date, coalesce(len(moods), 0) AS mentions,
       coalesce(len([mood FOR mood IN moods IF mood >= 0.05]), 0) AS positive,
       coalesce(len([mood FOR mood IN moods IF mood <= -0.05]), 0) AS negative,
       list_avg(moods) AS mean_sentiment, coalesce(len(quotes), 0) AS bars, quotes[-1] / quotes[1] - 1 AS day_return,
       sqrt(list_sum(list_transform(quotes, lambda price, n: pow(ln(price / quotes[greatest(n - 1, 1)]), 2))))
           AS volatility,
       list_max(list_transform(quotes, lambda price, n: 1 - price / list_max(quotes[:n]))) AS max_drawdown
FROM talk FULL JOIN days USING (ticker, market_date)
