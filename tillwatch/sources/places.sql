-- One validated place per postcode.
WITH typed AS (
  SELECT line_id, town, area,
         TRY_CAST(regexp_extract(postcode, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS postcode,
         CASE WHEN regexp_full_match(latitude, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(latitude AS DOUBLE)) THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(longitude, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(longitude AS DOUBLE)) THEN TRY_CAST(longitude AS DOUBLE) END AS lon
  FROM gazetteer)
SELECT postcode, lat, lon, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located, town, area
FROM typed WHERE postcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY line_id) = 1
