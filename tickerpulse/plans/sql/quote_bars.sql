-- uses: typed_quote_texts
SELECT ticker, datetime, arg_max(quote, place) AS quote, count(*) AS deliveries
FROM typed_quote_texts
WHERE source = 'archive' AND ticker IS NOT NULL AND datetime IS NOT NULL AND quote > 0
GROUP BY ticker, datetime
