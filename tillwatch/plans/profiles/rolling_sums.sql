-- For each transaction, the sums over its card's previous ten genuine amounts.
WITH counted AS (
  SELECT *, count(*) FILTER (status = 'GENUINE') OVER (
              PARTITION BY card_id ORDER BY transaction_dt, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS earlier
  FROM card_transactions WHERE card_id IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL),
wanted AS (SELECT *, unnest(range(earlier - 10, earlier)) AS place FROM counted)
SELECT t.txn_id, t.card_id, t.amount, count(g.amount) AS n, sum(g.amount) AS total, stddev_pop(g.amount) AS deviation,
       sqrt(count(g.amount) * sum(g.amount::HUGEINT * g.amount) - sum(g.amount) * sum(g.amount)) AS root_scatter
FROM wanted t
LEFT JOIN (SELECT * FROM counted WHERE status = 'GENUINE') g ON g.card_id = t.card_id AND g.earlier = t.place
GROUP BY t.txn_id, t.card_id, t.amount
