-- uses: places
WITH terminals AS (
  SELECT coalesce(area, 'unknown') AS area, pos_id, count(*) AS txns, count(*) FILTER (status = 'FRAUD') AS fraud_txns,
         count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards,
         coalesce(sum(amount) FILTER (status = 'FRAUD'), 0)::BIGINT AS fraud_amount
  FROM card_transactions LEFT JOIN places USING (postcode)
  WHERE pos_id IS NOT NULL AND status IN ('FRAUD', 'GENUINE') GROUP BY 1, 2)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY fraud_cards DESC, fraud_amount DESC, pos_id)::INT AS rank_no,
       pos_id, txns, fraud_txns, fraud_cards, fraud_amount
FROM terminals WHERE fraud_txns > 0 QUALIFY rank_no <= 10
