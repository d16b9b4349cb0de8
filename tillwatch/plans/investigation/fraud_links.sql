-- The cards and terminals that share a fraudulent transaction.
SELECT card_id, pos_id, count(*) AS fraud_txns, coalesce(sum(amount), 0) AS amount
FROM card_transactions WHERE status = 'FRAUD' AND card_id IS NOT NULL AND pos_id IS NOT NULL GROUP BY ALL
