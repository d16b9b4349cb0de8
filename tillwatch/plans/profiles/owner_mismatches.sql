SELECT txn_id, card_id, t.member_id, m.member_id AS holder_id, transaction_dt, status
FROM card_transactions t JOIN card_members m USING (card_id)
WHERE coalesce(updated_at, '-infinity') <= transaction_dt
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, m.member_id DESC NULLS LAST) = 1
    AND m.member_id <> t.member_id
