-- uses: text_preprocess, delivery_hits
SELECT seq, id, final, (avg(sign(valence)) FILTER (valence != 0))::FLOAT AS sentiment
FROM text_preprocess LEFT JOIN delivery_hits USING (seq)
GROUP BY seq, id, final
