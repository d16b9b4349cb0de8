-- uses: positions
WITH used AS (
  SELECT * FROM card_transactions JOIN positions USING (postcode)
  WHERE card_id IS NOT NULL AND status IN ('FRAUD', 'GENUINE')),
homes AS (
  SELECT card_id, postcode, lat, lon FROM used WHERE status = 'GENUINE' GROUP BY card_id, postcode, lat, lon
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, postcode) = 1),
measured AS (
  SELECT card_id, a.postcode AS home_postcode, b.status = 'GENUINE' AS genuine,
         CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
              WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
              ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END AS km
  FROM homes a JOIN used b USING (card_id))
SELECT card_id, home_postcode, count(*) FILTER (genuine) AS genuine_txns, avg(km) FILTER (genuine) AS genuine_mean_km,
       max(km) FILTER (genuine) AS genuine_max_km,
       count(*) FILTER (NOT genuine) AS fraud_txns, avg(km) FILTER (NOT genuine) AS fraud_mean_km
FROM measured GROUP BY ALL
