-- uses: arrival_verdicts, stored_profiles
WITH pooled AS (
  SELECT card_id, amount, transaction_dt, true AS live, msg_id AS id FROM arrival_verdicts WHERE status = 'GENUINE'
  UNION ALL
  SELECT card_id, amount, transaction_dt, false, txn_id FROM card_transactions
  WHERE status = 'GENUINE' AND amount IS NOT NULL AND transaction_dt IS NOT NULL),
newest AS (
  SELECT * FROM pooled
  QUALIFY bool_or(live) OVER (PARTITION BY card_id)
      AND row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC, live DESC, id DESC) <= 10),
limits AS (SELECT card_id, avg(amount) + 3 * stddev_pop(amount) AS new_ucl FROM newest GROUP BY card_id)
SELECT card_id, coalesce(new_ucl, ucl) AS ucl, score, new_ucl IS NOT NULL AS refreshed
FROM stored_profiles LEFT JOIN limits USING (card_id)
