-- uses: profiled_messages
SELECT msg_id, m.received_at, card_id,
       CASE WHEN card_id IS NULL AND coalesce(member_id, amount, postcode, pos_id) IS NULL AND transaction_dt IS NULL
            THEN 'no_fields'
            WHEN amount IS NULL THEN 'bad_amount' WHEN transaction_dt IS NULL THEN 'bad_time'
            ELSE 'bad_profile' END AS reason,
       payload
FROM profiled_messages m JOIN pos_messages USING (msg_id) WHERE is_error
