-- uses: screen_snapshot
SELECT min(msg_id) AS msg_id, card_id, member_id, amount, postcode, pos_id, transaction_dt, status, count(*) AS copies
FROM screen_snapshot m
WHERE status <> 'error'
  AND transaction_dt >= (SELECT min(transaction_dt) FROM card_transactions)
  AND transaction_dt <= (SELECT max(transaction_dt) FROM card_transactions)
  AND NOT EXISTS (
    SELECT 1 FROM card_transactions t
    WHERE t.amount = m.amount AND t.transaction_dt = m.transaction_dt AND t.card_id IS NOT DISTINCT FROM m.card_id
      AND t.member_id IS NOT DISTINCT FROM m.member_id AND t.postcode IS NOT DISTINCT FROM m.postcode
      AND t.pos_id IS NOT DISTINCT FROM m.pos_id)
GROUP BY ALL
