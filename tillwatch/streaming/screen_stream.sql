-- uses: arrival_verdicts
SELECT msg_id, card_id, member_id, amount, postcode, pos_id, transaction_dt, status FROM arrival_verdicts
