-- uses: stored_profiles, ingest_members
SELECT *, CASE WHEN score < 200 AND (old_score < 200) IS NOT TRUE THEN 'blocked'
               WHEN old_score < 200 AND (score < 200) IS NOT TRUE THEN 'released' ELSE 'none' END AS effect
FROM (
  SELECT card_id, p.score AS old_score, coalesce(h.score, p.score) AS score
  FROM stored_profiles p LEFT JOIN ingest_members h USING (card_id))
