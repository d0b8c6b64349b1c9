-- uses: mention_forward_returns
SELECT *, row_number() OVER (ORDER BY hit_rate DESC, calls DESC, author) AS position
FROM (SELECT author, count(*) AS calls, count(*) FILTER (forward_return * sign(sentiment) > 0) AS hits,
             hits / calls AS hit_rate, avg(forward_return * sign(sentiment)) AS mean_gain
      FROM mention_forward_returns JOIN comments_current USING (id)
      WHERE horizon_minutes = 60 AND forward_return IS NOT NULL AND abs(sentiment) >= 0.05 AND author IS NOT NULL
      GROUP BY author
      HAVING calls >= 3)
