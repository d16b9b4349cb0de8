-- uses: positions
WITH seconds AS (
  SELECT card_id, to_timestamp(floor(epoch(transaction_dt))) AS second_start, count(*) AS txns,
         count(*) FILTER (status = 'GENUINE') AS genuine_txns, list(DISTINCT postcode ORDER BY postcode) AS postcodes
  FROM card_transactions JOIN positions USING (postcode)
  WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL GROUP BY ALL HAVING count(DISTINCT postcode) >= 2)
SELECT card_id, second_start AS transaction_dt, txns, genuine_txns, postcodes,
       max(CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
                WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
                ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                     + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END) AS max_km
FROM (SELECT *, unnest(postcodes) AS other FROM (SELECT *, unnest(postcodes) AS one FROM seconds))
JOIN positions a ON a.postcode = one JOIN positions b ON b.postcode = other
GROUP BY ALL
