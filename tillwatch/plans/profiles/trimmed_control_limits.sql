WITH RECURSIVE trimming AS (
  SELECT card_id, list(amount::HUGEINT) AS kept, count(*) AS all_amounts, 0 AS steps
  FROM card_transactions WHERE status = 'GENUINE' AND card_id IS NOT NULL AND amount IS NOT NULL GROUP BY card_id
  UNION ALL
  SELECT card_id, remaining, all_amounts, steps + 1
  FROM (
    SELECT *,
           list_filter(kept, lambda x: n * x <= total OR (n * x - total) * (n * x - total) <= 9 * scatter) AS remaining
    FROM (
      SELECT *, len(kept) AS n, list_sum(kept) AS total,
             n * list_sum(list_transform(kept, lambda x: x * x)) - total * total AS scatter
      FROM trimming))
  WHERE len(remaining) < len(kept))
SELECT card_id, len(kept) AS n_kept, all_amounts - len(kept) AS n_dropped, steps AS rounds,
       list_avg(kept) + 3 * list_stddev_pop(kept) AS ucl
FROM trimming QUALIFY steps = max(steps) OVER (PARTITION BY card_id)
