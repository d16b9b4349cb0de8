WITH ordered AS (
  SELECT *, count(*) FILTER (status = 'GENUINE') OVER card AS run, row_number() OVER card AS place,
         lead(transaction_dt) OVER card AS next_time
  FROM card_transactions WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL AND status IN ('FRAUD', 'GENUINE')
  WINDOW card AS (PARTITION BY card_id ORDER BY transaction_dt, txn_id))
SELECT arg_min(txn_id, place) AS first_txn_id, card_id, min(transaction_dt) AS started_at,
       max(transaction_dt) AS ended_at, count(*) AS txns, count(DISTINCT pos_id) AS terminals,
       coalesce(sum(amount), 0)::BIGINT AS total_amount, last(next_time ORDER BY place) AS next_genuine_at
FROM ordered WHERE status = 'FRAUD' GROUP BY card_id, run
