-- uses: quote_bars, symbol_mentions
WITH traded AS (
    SELECT ticker, datetime, quote FROM quote_bars
    WHERE isodow(datetime) <= 5 AND datetime::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'
), bounds AS (
    SELECT unnest([min(datetime), max(datetime)]) AS datetime FROM traded GROUP BY traded.datetime::DATE
), moments AS (
    SELECT ticker, datetime, max(quote) AS quote
    FROM (FROM traded UNION ALL SELECT ticker, datetime, NULL FROM (SELECT DISTINCT ticker FROM traded), bounds)
    GROUP BY ALL
), pauses AS (
    SELECT ticker, lag(datetime) OVER same_day AS last_bar, datetime AS next_bar,
           CASE WHEN lag(quote) OVER same_day IS NULL THEN if(quote IS NULL, 'whole_day', 'late_start')
                ELSE if(quote IS NULL, 'until_close', 'halt') END AS kind,
           quote / lag(quote) OVER same_day - 1 AS move, date_diff('second', last_bar, next_bar) AS seconds
    FROM moments
    WINDOW same_day AS (PARTITION BY ticker, datetime::DATE ORDER BY datetime)
    QUALIFY seconds >= 600
)
SELECT pauses.*, count(id) AS mentions, avg(sentiment) AS mean_sentiment
FROM pauses
LEFT JOIN symbol_mentions AS talk ON talk.ticker = pauses.ticker AND created_est > last_bar AND created_est < next_bar
GROUP BY ALL
