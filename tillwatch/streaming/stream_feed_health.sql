-- uses: messages
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start, count(*) AS messages,
       count(*) FILTER (NOT is_complete) AS incomplete, count(*) FILTER (behind > 3600) AS late,
       count(*) FILTER (behind < 0) AS ahead, max(behind)::BIGINT AS max_lag_seconds
FROM (SELECT *, floor(epoch(received_at)) - epoch(transaction_dt) AS behind FROM messages) GROUP BY ALL
