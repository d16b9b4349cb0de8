WITH daily AS (
  SELECT pos_id, timezone('UTC', transaction_dt)::DATE AS txn_date, count(*) AS txns,
         count(*) FILTER (status = 'FRAUD') AS fraud_txns
  FROM card_transactions WHERE pos_id IS NOT NULL AND transaction_dt IS NOT NULL GROUP BY ALL),
based AS (
  SELECT d.*, coalesce(sum(b.txns), 0) AS total, coalesce(sum(b.txns * b.txns), 0) AS squares
  FROM daily d LEFT JOIN daily b ON b.pos_id = d.pos_id AND b.txn_date BETWEEN d.txn_date - 14 AND d.txn_date - 1
  GROUP BY ALL)
SELECT pos_id, txn_date, txns, fraud_txns, total / 14 AS mean_txns,
       (total + 3 * sqrt(14 * squares - total * total)) / 14 AS ucl
FROM based WHERE txn_date >= (SELECT min(txn_date) + 14 FROM daily) AND txns >= 5 AND txns > ucl
