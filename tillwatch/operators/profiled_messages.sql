-- Every message with its card's stored profile, or the defaults for an unknown card.
-- uses: messages, stored_profiles
SELECT m.*, p.card_id IS NOT NULL AS known_card,
       if(known_card, p.ucl, 0) AS ucl, if(known_card, p.score, 0) AS score,
       coalesce(p.bad_profile, false) AS bad_profile, p.last_postcode, p.last_ts,
       m.amount IS NULL OR m.transaction_dt IS NULL OR coalesce(p.bad_profile, false) AS is_error
FROM messages m LEFT JOIN stored_profiles p ON m.card_id = p.card_id
