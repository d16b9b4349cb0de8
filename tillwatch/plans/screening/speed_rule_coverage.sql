-- uses: arrival_verdicts, positions
SELECT timezone('UTC', received_at)::DATE AS received_date,
       CASE WHEN from_ts IS NULL THEN 'no_last_time' WHEN from_ts = transaction_dt THEN 'same_second'
            WHEN b.postcode IS NULL THEN 'no_position' WHEN a.postcode IS NULL THEN 'no_last_position'
            ELSE 'checked' END AS cause,
       count(*) AS messages, count(*) FILTER (status = 'GENUINE') AS accepted,
       coalesce(sum(amount) FILTER (status = 'GENUINE'), 0)::BIGINT AS accepted_amount
FROM arrival_verdicts v
LEFT JOIN positions a ON a.postcode = v.from_postcode
LEFT JOIN positions b ON b.postcode = v.postcode
WHERE status <> 'error' GROUP BY ALL
