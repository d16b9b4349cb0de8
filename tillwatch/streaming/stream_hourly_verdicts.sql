-- uses: arrival_verdicts, places
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_dt))) AS hour_start,
       coalesce(area, 'unknown') AS area,
       count(*) FILTER (status = 'GENUINE') AS genuine_txns, count(*) FILTER (status = 'FRAUD') AS fraud_txns,
       coalesce(sum(amount) FILTER (status = 'FRAUD'), 0)::BIGINT AS fraud_amount, fraud_txns / count(*) AS fraud_rate
FROM arrival_verdicts LEFT JOIN places USING (postcode) WHERE status <> 'error' GROUP BY 1, 2
