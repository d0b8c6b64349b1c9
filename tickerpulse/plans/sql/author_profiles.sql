-- uses: symbol_mentions
WITH pauses AS (
    SELECT *,
           date_diff('second', lag(created_est) OVER (PARTITION BY author ORDER BY created_est), created_est) AS pause
    FROM scored_comments WHERE author IS NOT NULL
), focus AS (
    SELECT author, sum(n)::BIGINT AS named, count(*) AS different, first(ticker ORDER BY n DESC, ticker) AS top_ticker
    FROM (SELECT author, ticker, count(*) AS n FROM symbol_mentions GROUP BY ALL)
    GROUP BY author
)
SELECT author, count(*) AS comments, count(DISTINCT created_est::DATE) AS active_days,
       count(DISTINCT final) AS distinct_texts, 1 + count(*) FILTER (pause > 1800) AS sessions,
       avg(sentiment) AS mean_sentiment, coalesce(named, 0) AS mentions, coalesce(different, 0) AS tickers, top_ticker
FROM pauses LEFT JOIN focus USING (author)
GROUP BY author, named, different, top_ticker
