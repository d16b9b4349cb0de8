-- uses: points_of_compromise, ingest_members
SELECT t.card_id, any_value(h.member_id) AS holder_id, count(DISTINCT pos_id) AS terminals,
       max(transaction_dt) AS last_exposed_at, first(pos_id ORDER BY p.victim_share DESC, pos_id) AS worst_pos_id,
       max(p.victim_share) AS victim_share
FROM card_transactions t JOIN points_of_compromise p USING (pos_id) LEFT JOIN ingest_members h ON h.card_id = t.card_id
WHERE status = 'GENUINE' AND t.card_id IS NOT NULL AND transaction_dt BETWEEN first_exposure AND last_exposure
  AND NOT EXISTS (
    SELECT 1 FROM card_transactions f
    WHERE f.card_id = t.card_id AND f.status = 'FRAUD' AND f.transaction_dt IS NOT NULL)
GROUP BY t.card_id
