-- The transactions with a recorded outcome, and what was known at each.
-- uses: rolling_sums, score_at_transaction, ledger_travel
SELECT t.status = 'FRAUD' AS fraud, t.amount, t.transaction_dt, n, total, root_scatter,
       coalesce(score, 0) AS score, speed_kmh
FROM card_transactions t
JOIN rolling_sums USING (txn_id) JOIN score_at_transaction USING (txn_id) JOIN ledger_travel USING (txn_id)
WHERE t.status IN ('FRAUD', 'GENUINE')
