-- Every message with the version of its card's profile that had been loaded when it arrived.
-- uses: messages, profile_rows
WITH clocked AS (SELECT *, max(received_at) OVER (PARTITION BY card_id ORDER BY msg_id) AS clock FROM messages)
SELECT m.*, p.line_id, if(p.card_id IS NULL, 0, p.ucl) AS ucl, if(p.card_id IS NULL, 0, p.score) AS score,
       p.last_postcode, p.last_ts,
       m.amount IS NULL OR m.transaction_dt IS NULL OR coalesce(p.bad_profile, false) AS is_error
FROM clocked m LEFT JOIN profile_rows p ON p.card_id = m.card_id AND coalesce(p.loaded_at, '-infinity') <= m.clock
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY p.loaded_at DESC NULLS LAST, p.line_id DESC) = 1
