-- uses: profile_rows
SELECT line_id, loaded_at, card_id, ucl, score, bad_profile, last_postcode, last_ts
FROM profile_rows WHERE line_id IS NOT NULL
