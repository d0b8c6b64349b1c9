-- uses: scored_comments
WITH labelled AS (
    SELECT id, label, CASE WHEN sentiment >= 0.05 THEN 1 WHEN sentiment <= -0.05 THEN -1 ELSE 0 END AS predicted
    FROM scored_comments JOIN comment_labels ON id = comment_id
)
SELECT label, predicted, count(id) AS comments,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY label), 0) AS share_of_label,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM (SELECT label, unnest([-1, 0, 1]) AS predicted FROM (SELECT unnest([-1, 0, 1]) AS label))
LEFT JOIN labelled USING (label, predicted)
GROUP BY label, predicted
