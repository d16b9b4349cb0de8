-- uses: stored_profiles, build_profiles
SELECT coalesce(s.card_id, r.card_id) AS card_id,
       CASE WHEN s.card_id IS NULL THEN 'no_profile' WHEN s.bad_profile THEN 'bad_profile'
            WHEN r.card_id IS NULL THEN 'no_history' WHEN s.last_ts IS NULL OR s.last_ts < r.last_ts THEN 'stale'
            ELSE 'current' END AS finding,
       s.ucl AS stored_ucl, r.ucl AS rebuilt_ucl, s.score AS stored_score, r.score AS rebuilt_score,
       s.last_ts AS stored_ts, r.last_ts AS rebuilt_ts
FROM stored_profiles s FULL JOIN build_profiles r ON s.card_id = r.card_id
