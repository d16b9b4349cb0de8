SELECT t.txn_id, t.card_id,
       count(*) FILTER (epoch_us(t.transaction_dt) - epoch_us(o.transaction_dt) <= 3600000000) AS txns_1h,
       count(*) AS txns_24h, coalesce(sum(o.amount), 0)::BIGINT AS amount_24h, count(DISTINCT o.pos_id) AS terminals_24h
FROM card_transactions t JOIN card_transactions o
  ON o.card_id = t.card_id AND epoch_us(t.transaction_dt) - epoch_us(o.transaction_dt) BETWEEN 0 AND 86400000000
GROUP BY ALL
