-- uses: profiled_messages, travel_speed
SELECT msg_id, card_id, member_id, amount, postcode, pos_id, transaction_dt,
       if(is_error, NULL, (amount > ucl) IS TRUE) AS over_limit,
       if(is_error, NULL, (score < 200) IS TRUE) AS low_score,
       if(is_error, NULL, (speed_kmh > 900) IS TRUE) AS too_fast,
       CASE WHEN is_error THEN 'error' WHEN over_limit OR low_score OR too_fast THEN 'FRAUD'
            ELSE 'GENUINE' END AS status
FROM profiled_messages JOIN travel_speed USING (msg_id)
