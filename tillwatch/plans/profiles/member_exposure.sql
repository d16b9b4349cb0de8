-- uses: ingest_members, stored_profiles
WITH activity AS (
  SELECT card_id, count(*) AS n, count(*) FILTER (status = 'FRAUD') AS frauds,
         sum(amount) FILTER (status = 'FRAUD') AS lost
  FROM card_transactions GROUP BY card_id)
SELECT member_id, h.score, count(*) AS cards, coalesce(sum(ucl), 0) AS total_ucl, coalesce(sum(n), 0)::BIGINT AS txns,
       coalesce(sum(frauds), 0)::BIGINT AS fraud_txns, coalesce(sum(lost), 0)::BIGINT AS fraud_amount,
       count(*) FILTER (frauds > 0) AS defrauded_cards
FROM ingest_members h LEFT JOIN stored_profiles USING (card_id) LEFT JOIN activity USING (card_id)
WHERE member_id IS NOT NULL GROUP BY ALL
