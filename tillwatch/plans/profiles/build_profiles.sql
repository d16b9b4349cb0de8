-- uses: latest_genuine, control_limits, ingest_members
SELECT card_id, ucl, coalesce(score, 0) AS score, postcode AS last_postcode, transaction_dt AS last_ts
FROM latest_genuine JOIN control_limits USING (card_id) LEFT JOIN ingest_members USING (card_id)
WHERE recency = 1
