-- uses: postcode_outcomes
WITH RECURSIVE risky AS MATERIALIZED (
  SELECT * FROM postcode_outcomes QUALIFY fraud_txns * sum(txns) OVER () > txns * sum(fraud_txns) OVER ()),
touching AS MATERIALIZED (
  SELECT a.postcode AS one, b.postcode AS other FROM risky a JOIN risky b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
  WHERE CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
             WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
             ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                  + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END <= 25),
reach AS (
  SELECT postcode, postcode AS reached FROM risky
  UNION
  SELECT postcode, other FROM reach JOIN touching ON one = reached)
SELECT reach.postcode, min(reached) AS zone_id, count(*) AS zone_postcodes, sum(txns)::BIGINT AS zone_txns,
       sum(fraud_txns)::BIGINT AS zone_fraud_txns
FROM reach JOIN risky ON risky.postcode = reached GROUP BY reach.postcode
