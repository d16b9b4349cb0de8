-- uses: arrival_verdicts
WITH refused AS (
  SELECT card_id, member_id, amount, postcode, pos_id, transaction_dt, from_postcode, from_ts,
         min(received_at) AS at_first
  FROM arrival_verdicts WHERE too_fast AND NOT over_limit AND NOT low_score GROUP BY ALL)
SELECT card_id, from_postcode AS state_postcode, from_ts AS state_ts, count(*) AS refusals,
       sum(amount)::BIGINT AS refused_amount, min(at_first) AS first_refused_at, max(at_first) AS last_refused_at
FROM refused GROUP BY ALL HAVING count(*) >= 2
