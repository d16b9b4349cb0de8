-- uses: messages
SELECT pos_id, count(*) AS messages, count(*) FILTER (behind < 0) AS ahead,
       count(*) FILTER (behind > 30 * 86400) AS far_behind,
       (max(-behind) FILTER (behind < 0))::BIGINT AS max_ahead_seconds,
       max(received_at) FILTER (behind NOT BETWEEN 0 AND 30 * 86400) AS last_fault_at
FROM (SELECT *, floor(epoch(received_at)) - epoch(transaction_dt) AS behind FROM messages)
WHERE pos_id IS NOT NULL AND transaction_dt IS NOT NULL GROUP BY pos_id HAVING ahead + far_behind > 0
