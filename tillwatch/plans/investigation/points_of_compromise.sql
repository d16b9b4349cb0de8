WITH timed AS (
  SELECT *, epoch_us(min(transaction_dt) FILTER (status = 'FRAUD') OVER (PARTITION BY card_id))
            - epoch_us(transaction_dt) BETWEEN 1 AND 336 * 3600000000 AS exposed
  FROM card_transactions WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL)
SELECT pos_id, count(DISTINCT card_id) FILTER (exposed) AS victims, count(DISTINCT card_id) AS visitors,
       victims / visitors AS victim_share,
       min(transaction_dt) FILTER (exposed) AS first_exposure, max(transaction_dt) FILTER (exposed) AS last_exposure
FROM timed WHERE status = 'GENUINE' AND pos_id IS NOT NULL GROUP BY pos_id HAVING victims >= 2
