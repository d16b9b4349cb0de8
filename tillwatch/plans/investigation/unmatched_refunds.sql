-- uses: compact_ledger
WITH RECURSIVE payments AS (
  SELECT *, sum(if(amount > 0 AND status = 'GENUINE', amount, 0)) OVER account AS paid,
         count_if(amount < 0) OVER account AS step
  FROM compact_ledger
  WHERE card_id IS NOT NULL AND pos_id IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
  WINDOW account AS (PARTITION BY card_id, pos_id ORDER BY transaction_dt, txn_id)),
refunds AS MATERIALIZED (SELECT * FROM payments WHERE amount < 0),
walk AS (
  SELECT *, paid::BIGINT AS net_paid FROM refunds WHERE step = 1
  UNION ALL
  SELECT r.*, w.net_paid + r.paid - w.paid + if(w.status = 'GENUINE' AND w.net_paid + w.amount >= 0, w.amount, 0)
  FROM walk w JOIN refunds r ON r.card_id = w.card_id AND r.pos_id = w.pos_id AND r.step = w.step + 1)
SELECT txn_id, card_id, pos_id, amount, transaction_dt, status, net_paid FROM walk WHERE net_paid + amount < 0
