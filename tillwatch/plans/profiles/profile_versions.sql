-- uses: profile_rows
SELECT card_id,
       row_number() OVER (PARTITION BY card_id ORDER BY loaded_at DESC NULLS LAST, line_id DESC)::INT AS version_no,
       line_id, loaded_at, ucl, score, bad_profile, last_postcode, last_ts
FROM profile_rows QUALIFY version_no <= 5
