-- uses: profiled_messages
SELECT msg_id, card_id, known_card, ucl, score, bad_profile, last_postcode, last_ts FROM profiled_messages
