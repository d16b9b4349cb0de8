-- uses: profile_versions
SELECT card_id, ucl, score, bad_profile, last_postcode, last_ts, line_id FROM profile_versions WHERE version_no = 1
