SELECT ticker, name, sector, venue, count(*) OVER (PARTITION BY ticker) AS listings
FROM (SELECT lower(trim(symbol, ' ')) AS ticker,
             nullif(name, '') AS name, nullif(sector, '') AS sector, nullif(venue, '') AS venue
      FROM ticker_symbols)
WHERE ticker != ''
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY sector NULLS LAST, venue NULLS LAST, name NULLS LAST) = 1
