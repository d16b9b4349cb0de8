-- uses: rule_inputs
WITH settings AS (
  SELECT *, unnest([300, 600, 900, 1200]) AS max_speed_kmh
  FROM (SELECT *, unnest([150, 200, 250, 300]) AS min_score FROM (SELECT unnest([2, 3, 4, 5]) AS sigmas))),
judged AS (
  SELECT *, (amount > (total + sigmas * root_scatter) / n OR score < min_score
             OR speed_kmh > max_speed_kmh) IS TRUE AS flagged
  FROM settings LEFT JOIN rule_inputs ON true)
SELECT sigmas, min_score, max_speed_kmh,
       count(*) FILTER (flagged AND fraud) AS true_pos, count(*) FILTER (flagged AND NOT fraud) AS false_pos,
       count(*) FILTER (NOT flagged AND fraud) AS false_neg, count(*) FILTER (NOT flagged AND NOT fraud) AS true_neg
FROM judged GROUP BY ALL
