SELECT txn_id, t.member_id, score, scored_at, coalesce(score, 0) < 200 AS low_score
FROM card_transactions t
LEFT JOIN member_scores s
  ON s.member_id = t.member_id AND NOT isnan(score) AND coalesce(scored_at, '-infinity') <= transaction_dt
WHERE transaction_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC NULLS LAST, score) = 1
