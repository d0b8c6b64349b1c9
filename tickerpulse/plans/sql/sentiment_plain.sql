-- uses: delivery_hits
SELECT seq, id, count(token) AS hits,
       coalesce(sum(valence) FILTER (valence > 0), 0) AS positive_sum,
       coalesce(sum(valence) FILTER (valence < 0), 0) AS negative_sum,
       first(token ORDER BY abs(valence) DESC, token) AS strongest,
       round((positive_sum + negative_sum) / sqrt(pow(positive_sum + negative_sum, 2) + 15), 4) + 0 AS sentiment
FROM forum_comments LEFT JOIN (SELECT * FROM delivery_hits WHERE len(token) > 1) USING (seq)
GROUP BY seq, id
