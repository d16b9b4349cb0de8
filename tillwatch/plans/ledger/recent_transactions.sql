SELECT card_id, count(*) AS txns, min(transaction_dt) AS first_ts,
       list(struct_pack(txn_id, transaction_dt, amount, postcode, pos_id, status)
            ORDER BY transaction_dt DESC, txn_id DESC)[:10] AS recent
FROM card_transactions WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL GROUP BY card_id
