-- Every typed version of a profile: the stored rows, which have no line_id, and the loadable lines of the files.
WITH split AS (
  SELECT *, list_transform(regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                           lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM profile_lines),
headed AS (
  SELECT *, first(fields) OVER file AS header, row_number() OVER file AS line_no
  FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_id)),
texts AS (
  SELECT regexp_replace(trim(fields[list_position(header, 'card_id')], ' '), '\.0$', '') AS card_id, line_id, loaded_at,
         fields[list_position(header, 'UCL')] AS ucl_text, fields[list_position(header, 'score')] AS score_text,
         fields[list_position(header, 'postcode')] AS place,
         trim(fields[list_position(header, 'transaction_dt')], ' ') AS clock
  FROM headed
  WHERE line_no > 1 AND len(fields) <= len(header) AND card_id <> ''
    AND list_has_all(header, ['card_id', 'transaction_dt', 'score', 'postcode', 'UCL'])
  UNION ALL
  SELECT card_id, NULL, NULL, ucl, score, postcode, trim(transaction_dt, ' ') FROM card_profiles)
SELECT card_id, line_id, loaded_at,
       CASE WHEN regexp_full_match(ucl_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(ucl_text AS DOUBLE)) THEN TRY_CAST(ucl_text AS DOUBLE) END AS ucl,
       CASE WHEN regexp_full_match(score_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(score_text AS DOUBLE)) THEN TRY_CAST(score_text AS DOUBLE) END AS score,
       (ucl IS NULL AND lower(trim(coalesce(ucl_text, ''), ' ')) NOT IN ('', 'nan'))
         OR (score IS NULL AND lower(trim(coalesce(score_text, ''), ' ')) NOT IN ('', 'nan')) AS bad_profile,
       TRY_CAST(regexp_extract(place, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS last_postcode,
       CASE WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\.\d{3}Z| \d\d:\d\d:\d\d)')
            THEN timezone('UTC', try_strptime(replace(clock[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS last_ts
FROM texts
