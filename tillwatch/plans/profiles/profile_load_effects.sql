-- uses: profile_rows
WITH winners AS (
  SELECT *, (score < 200) IS TRUE AS low FROM profile_rows
  QUALIFY row_number() OVER (PARTITION BY card_id, loaded_at ORDER BY line_id DESC) = 1),
compared AS (
  SELECT *, lag(low) OVER card AS was_low, lag(ucl) OVER card AS old_ucl, lag(bad_profile) OVER card AS was_bad,
         lag(last_ts) OVER card AS old_ts
  FROM winners WINDOW card AS (PARTITION BY card_id ORDER BY loaded_at NULLS FIRST))
SELECT loaded_at, count(*) AS cards, count(*) FILTER (was_low IS NULL) AS added,
       count(*) FILTER (low AND NOT was_low) AS blocked, count(*) FILTER (was_low AND NOT low) AS released,
       count(*) FILTER (ucl > old_ucl) AS limit_raised, count(*) FILTER (ucl < old_ucl) AS limit_lowered,
       count(*) FILTER (ucl IS NULL AND old_ucl IS NOT NULL) AS limit_lost,
       count(*) FILTER (bad_profile AND NOT was_bad) AS spoiled, count(*) FILTER (last_ts < old_ts) AS set_back
FROM compared WHERE loaded_at IS NOT NULL GROUP BY loaded_at
