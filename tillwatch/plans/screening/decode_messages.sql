-- uses: messages
SELECT msg_id, card_id, member_id, amount, postcode, pos_id, transaction_dt, is_complete FROM messages
