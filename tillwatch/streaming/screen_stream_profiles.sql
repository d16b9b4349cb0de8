-- uses: arrival_verdicts, stored_profiles
WITH moved AS (
  SELECT card_id, msg_id, postcode, transaction_dt FROM arrival_verdicts WHERE status = 'GENUINE'
  QUALIFY msg_id = max(msg_id) OVER (PARTITION BY card_id))
SELECT card_id, ucl, score, bad_profile, if(msg_id IS NULL, last_postcode, postcode) AS last_postcode,
       if(msg_id IS NULL, last_ts, transaction_dt) AS last_ts, msg_id AS last_msg_id
FROM stored_profiles LEFT JOIN moved USING (card_id)
