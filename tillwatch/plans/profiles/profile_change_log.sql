-- uses: profile_rows
WITH changes AS (
  SELECT * FROM profile_rows
  WINDOW card AS (PARTITION BY card_id ORDER BY loaded_at NULLS FIRST, line_id)
  QUALIFY row_number() OVER card = 1 OR ucl IS DISTINCT FROM lag(ucl) OVER card
       OR score IS DISTINCT FROM lag(score) OVER card OR bad_profile <> lag(bad_profile) OVER card)
SELECT card_id, (row_number() OVER later)::INT AS change_no, ucl, score, bad_profile,
       loaded_at AS valid_from, lead(loaded_at) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY card_id ORDER BY loaded_at NULLS FIRST, line_id)
