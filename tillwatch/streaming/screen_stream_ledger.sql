-- uses: arrival_verdicts
SELECT 'history' AS origin, txn_id AS source_id, txn_id::TEXT AS row_key,
       card_id, member_id, amount, postcode, pos_id, transaction_dt, status
FROM card_transactions
UNION ALL
SELECT 'stream', msg_id,
       concat_ws('.', coalesce(card_id, 'None'), coalesce(member_id::TEXT, 'None'),
                 strftime(timezone('UTC', transaction_dt), '%Y-%m-%d %H:%M:%S'), msg_id),
       card_id, member_id, amount, postcode, pos_id, transaction_dt, status
FROM arrival_verdicts WHERE status <> 'error'
