-- uses: messages
WITH gaps AS (
  SELECT *, epoch(transaction_dt)
            - epoch(lag(transaction_dt) OVER (PARTITION BY card_id ORDER BY transaction_dt, msg_id)) AS quiet
  FROM messages WHERE is_complete),
numbered AS (
  SELECT *, count(*) FILTER (quiet > 1800) OVER (PARTITION BY card_id ORDER BY transaction_dt, msg_id) AS session_no
  FROM gaps)
SELECT card_id, min(transaction_dt) AS started_at, max(transaction_dt) AS ended_at, count(*) AS messages,
       sum(amount)::BIGINT AS total_amount, max(amount) AS max_amount
FROM numbered GROUP BY card_id, session_no
