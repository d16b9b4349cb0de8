-- The feed judged in order of arrival, with the state that each message was measured from.
-- uses: profiled_messages, positions
WITH RECURSIVE steps AS MATERIALIZED (
  SELECT *, dense_rank() OVER (ORDER BY card_id) AS chain,
         row_number() OVER (PARTITION BY card_id ORDER BY msg_id) AS step
  FROM profiled_messages),
walk AS (
  SELECT chain, 0::BIGINT AS step, NULL::INT AS from_postcode, NULL::TIMESTAMPTZ AS from_ts, NULL::DOUBLE AS speed_kmh,
         false AS genuine, last_postcode AS to_postcode, last_ts AS to_ts
  FROM steps WHERE step = 1
  UNION ALL
  SELECT chain, step, from_postcode, from_ts, CASE WHEN hours > 0 THEN km / hours ELSE -1 END AS speed,
         NOT is_error AND (amount > ucl OR score < 200 OR speed > 900) IS NOT TRUE AS passes,
         if(passes, postcode, from_postcode), if(passes, transaction_dt, from_ts)
  FROM (
    SELECT s.*, w.to_postcode AS from_postcode, w.to_ts AS from_ts,
           abs(floor(epoch(s.transaction_dt)) - floor(epoch(w.to_ts))) / 3600 AS hours,
           CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN NULL
                WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
                ELSE 111.18957696 * degrees(acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                     + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))))) END AS km
    FROM walk w JOIN steps s ON s.chain = w.chain AND s.step = w.step + 1
    LEFT JOIN positions a ON a.postcode = w.to_postcode
    LEFT JOIN positions b ON b.postcode = s.postcode))
SELECT msg_id, received_at, card_id, member_id, amount, postcode, pos_id, transaction_dt, ucl, score,
       from_postcode, from_ts, speed_kmh,
       if(is_error, NULL, (amount > ucl) IS TRUE) AS over_limit,
       if(is_error, NULL, (score < 200) IS TRUE) AS low_score,
       if(is_error, NULL, (speed_kmh > 900) IS TRUE) AS too_fast,
       CASE WHEN is_error THEN 'error' WHEN genuine THEN 'GENUINE' ELSE 'FRAUD' END AS status
FROM steps JOIN walk USING (chain, step)
