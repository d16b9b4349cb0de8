-- uses: messages
SELECT msg_id, received_at, card_id, member_id, amount, postcode, pos_id, transaction_dt
FROM messages WHERE is_complete
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY card_id, member_id, amount, postcode, pos_id, transaction_dt)
