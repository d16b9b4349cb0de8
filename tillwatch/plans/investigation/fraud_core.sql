-- uses: fraud_links
WITH RECURSIVE peeling AS (
  SELECT card_id, pos_id, fraud_txns, 2::BIGINT AS card_links, 2::BIGINT AS terminal_links, false AS settled
  FROM fraud_links
  UNION ALL
  SELECT *, min(least(at_card, at_terminal)) OVER () >= 2
  FROM (
    SELECT card_id, pos_id, fraud_txns, count(*) OVER (PARTITION BY card_id) AS at_card,
           count(*) OVER (PARTITION BY pos_id) AS at_terminal
    FROM peeling WHERE NOT settled AND card_links >= 2 AND terminal_links >= 2))
SELECT card_id, pos_id, fraud_txns, card_links, terminal_links FROM peeling WHERE settled
