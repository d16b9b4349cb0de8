-- uses: arrival_verdicts
SELECT msg_id, card_id, transaction_dt, from_ts AS state_ts,
       (epoch(from_ts) - epoch(transaction_dt))::BIGINT AS behind_seconds, speed_kmh, status
FROM arrival_verdicts WHERE status <> 'error' AND transaction_dt < from_ts
