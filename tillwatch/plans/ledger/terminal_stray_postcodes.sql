-- uses: positions
WITH reported AS (
  SELECT pos_id, postcode, lat, lon, count(*) AS txns
  FROM card_transactions JOIN positions USING (postcode) WHERE pos_id IS NOT NULL GROUP BY ALL),
usual AS (SELECT * FROM reported QUALIFY row_number() OVER (PARTITION BY pos_id ORDER BY txns DESC, postcode) = 1)
SELECT pos_id, b.postcode, b.txns, a.postcode AS usual_postcode, a.txns AS usual_txns,
       CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
            WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
            ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END AS distance_km
FROM usual a JOIN reported b USING (pos_id) WHERE distance_km > 100
