-- uses: fraud_links
WITH RECURSIVE tied AS MATERIALIZED (
  SELECT DISTINCT a.pos_id AS one, b.pos_id AS other FROM fraud_links a JOIN fraud_links b USING (card_id)),
reach AS (
  SELECT one AS pos_id, other AS reached FROM tied
  UNION
  SELECT pos_id, other FROM reach JOIN tied ON one = reached),
ringed AS (
  SELECT * FROM fraud_links JOIN (SELECT pos_id, min(reached) AS ring_id FROM reach GROUP BY pos_id) USING (pos_id))
SELECT unnest(list(DISTINCT card_id)) AS card_id, ring_id, count(DISTINCT card_id) AS ring_cards,
       count(DISTINCT pos_id) AS ring_terminals, sum(amount)::BIGINT AS ring_amount
FROM ringed GROUP BY ring_id
