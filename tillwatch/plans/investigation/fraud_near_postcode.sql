-- uses: postcode_outcomes
SELECT a.postcode, count(*) AS neighbours, sum(b.txns)::BIGINT AS txns, sum(b.fraud_txns)::BIGINT AS fraud_txns,
       sum(b.fraud_txns) / sum(b.txns) AS fraud_rate
FROM postcode_outcomes a JOIN postcode_outcomes b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
WHERE CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
           WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
           ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END <= 50
GROUP BY a.postcode
