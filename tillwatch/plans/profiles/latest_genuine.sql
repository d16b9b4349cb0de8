-- Each card's ten newest genuine amounts.
SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC, txn_id DESC) AS recency
FROM card_transactions
WHERE status = 'GENUINE' AND card_id IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
QUALIFY recency <= 10
