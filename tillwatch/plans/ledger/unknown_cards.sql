-- uses: messages
SELECT card_id, count(*) AS messages, coalesce(sum(amount), 0)::BIGINT AS total_amount,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       (card_id IN (SELECT card_id FROM card_members)) IS TRUE AS issued,
       (card_id IN (SELECT card_id FROM card_transactions)) IS TRUE AS has_history
FROM messages WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM card_profiles) GROUP BY card_id
