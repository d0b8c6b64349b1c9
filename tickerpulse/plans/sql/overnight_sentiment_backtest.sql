-- uses: overnight_sentiment_gap, daily_buzz_volatility
WITH positions AS (
    SELECT open_date, day_return,
           if(night.mentions >= 3 AND abs(round(night.mean_sentiment, 6)) >= 0.05,
              sign(night.mean_sentiment), 0) AS side
    FROM overnight_sentiment_gap AS night
    JOIN daily_buzz_volatility AS days ON days.ticker = night.ticker AND market_date = open_date
    WHERE bars >= 2
)
SELECT open_date, count(*) AS tickers, count(*) FILTER (side = 1) AS bought, count(*) FILTER (side = -1) AS sold,
       avg(side * day_return) FILTER (side != 0) AS strategy_return, avg(day_return) AS market_return
FROM positions
GROUP BY open_date
