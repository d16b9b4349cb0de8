SELECT txn_id, card_id, member_id, amount, postcode, pos_id, transaction_dt, status,
       timezone('UTC', transaction_dt)::DATE AS txn_date, count(*) OVER same AS copies
FROM card_transactions
WINDOW same AS (PARTITION BY card_id, member_id, amount, postcode, pos_id, transaction_dt)
QUALIFY txn_id = max(txn_id) OVER same
