-- uses: profiled_messages
SELECT s.msg_id, s.card_id, s.amount, p.msg_id AS probe_msg_id, p.amount AS probe_amount,
       (epoch(s.transaction_dt) - epoch(p.transaction_dt))::BIGINT AS gap_seconds
FROM profiled_messages s JOIN profiled_messages p ON p.card_id = s.card_id AND p.msg_id < s.msg_id
WHERE s.is_complete AND s.amount > 100 AND s.amount > s.ucl AND p.is_complete AND p.amount BETWEEN 1 AND 100
QUALIFY p.msg_id = max(p.msg_id) OVER (PARTITION BY s.msg_id) AND gap_seconds BETWEEN 0 AND 1800
