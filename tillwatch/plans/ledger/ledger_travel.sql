-- uses: positions
WITH linked AS (
  SELECT *, last_value(if(status = 'GENUINE', txn_id, NULL) IGNORE NULLS) OVER (
              PARTITION BY card_id ORDER BY transaction_dt, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS prev_txn_id
  FROM card_transactions WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL)
SELECT t.txn_id, t.card_id, t.prev_txn_id,
       CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
            WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
            ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END AS distance_km,
       abs(floor(epoch(t.transaction_dt)) - floor(epoch(p.transaction_dt))) / 3600 AS gap_hours,
       CASE WHEN gap_hours > 0 THEN distance_km / gap_hours ELSE -1 END AS speed_kmh,
       (speed_kmh > 900) IS TRUE AS too_fast
FROM linked t
LEFT JOIN card_transactions p ON p.txn_id = t.prev_txn_id
LEFT JOIN positions a ON a.postcode = p.postcode
LEFT JOIN positions b ON b.postcode = t.postcode
