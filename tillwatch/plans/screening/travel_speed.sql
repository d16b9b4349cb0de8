-- uses: profiled_messages, positions
SELECT msg_id,
       CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
            WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
            ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END AS distance_km,
       abs(epoch(transaction_dt) - epoch(last_ts)) / 3600 AS gap_hours,
       CASE WHEN gap_hours > 0 THEN distance_km / gap_hours ELSE -1 END AS speed_kmh
FROM profiled_messages m
LEFT JOIN positions a ON a.postcode = m.last_postcode
LEFT JOIN positions b ON b.postcode = m.postcode
