-- uses: symbol_mention_monitor, quotes_typed
SELECT DISTINCT id, created_est, symbol
FROM symbol_mention_monitor
WHERE NOT EXISTS (SELECT 1 FROM quotes_typed
                  WHERE status = 'ok' AND ticker = symbol
                    AND datetime BETWEEN created_est - INTERVAL 60 SECOND AND created_est)
