-- uses: places
SELECT txn_date, area, count(*) AS txns, count(*) FILTER (status = 'FRAUD') AS fraud_txns,
       count(*) FILTER (status = 'GENUINE') AS genuine_txns, count(DISTINCT card_id) AS cards,
       coalesce(sum(amount) FILTER (status = 'FRAUD'), 0)::BIGINT AS fraud_amount,
       fraud_txns / nullif(fraud_txns + genuine_txns, 0) AS fraud_rate
FROM (
  SELECT t.*, timezone('UTC', transaction_dt)::DATE AS txn_date, coalesce(area, 'unknown') AS area
  FROM card_transactions t LEFT JOIN places USING (postcode) WHERE transaction_dt IS NOT NULL)
GROUP BY CUBE (txn_date, area)
