WITH RECURSIVE used AS (
  SELECT card_id, pos_id::TEXT AS terminal, (status = 'FRAUD')::INT AS fraud FROM card_transactions
  WHERE card_id IS NOT NULL AND pos_id IS NOT NULL AND status IN ('FRAUD', 'GENUINE')),
ends AS MATERIALIZED (
  SELECT 'card' AS kind, card_id AS node_id, 'terminal' AS other_kind, terminal AS other_id, fraud FROM used
  UNION ALL
  SELECT 'terminal', terminal, 'card', card_id, fraud FROM used),
risks AS (
  SELECT kind, node_id, avg(fraud) AS own_risk, avg(fraud) AS risk, 0 AS step FROM ends GROUP BY kind, node_id
  UNION ALL
  SELECT e.kind, e.node_id, avg(fraud), 0.15 * avg(fraud) + 0.85 * avg(r.risk), r.step + 1
  FROM ends e JOIN risks r ON r.kind = e.other_kind AND r.node_id = e.other_id
  WHERE r.step < 10 GROUP BY e.kind, e.node_id, r.step)
SELECT kind, node_id, own_risk, risk FROM risks WHERE step = 10
