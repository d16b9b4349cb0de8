-- uses: arrival_verdicts
SELECT timezone('UTC', transaction_dt)::DATE AS txn_date, over_limit, low_score, too_fast,
       count(*) AS messages, count(DISTINCT card_id) AS cards, sum(amount)::BIGINT AS total_amount
FROM arrival_verdicts WHERE status <> 'error' GROUP BY ALL
