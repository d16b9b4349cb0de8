-- The stored profiles, typed.
-- uses: profile_rows
SELECT card_id, ucl, score, bad_profile, last_postcode, last_ts FROM profile_rows WHERE line_id IS NULL
