-- uses: rule_inputs
WITH judged AS (
  SELECT *, ((rule_name IN ('limit', 'any') AND amount > (total + 3 * root_scatter) / n)
          OR (rule_name IN ('score', 'any') AND score < 200)
          OR (rule_name IN ('speed', 'any') AND speed_kmh > 900)) IS TRUE AS flagged
  FROM unnest(['limit', 'score', 'speed', 'any']) rules(rule_name) LEFT JOIN rule_inputs ON true)
SELECT rule_name,
       count(*) FILTER (flagged AND fraud) AS true_pos, count(*) FILTER (flagged AND NOT fraud) AS false_pos,
       count(*) FILTER (NOT flagged AND fraud) AS false_neg, count(*) FILTER (NOT flagged AND NOT fraud) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
       coalesce(sum(amount) FILTER (flagged AND fraud), 0)::BIGINT AS caught_amount,
       coalesce(sum(amount) FILTER (flagged AND NOT fraud), 0)::BIGINT AS refused_amount
FROM judged GROUP BY rule_name
