-- uses: messages
WITH transactions AS (
  SELECT DISTINCT card_id, member_id, amount, postcode, pos_id, transaction_dt FROM messages
  WHERE is_complete AND abs(epoch_us(received_at) - epoch_us(transaction_dt)) <= 3600000000)
SELECT card_id, to_timestamp((floor(epoch(transaction_dt) / 300) - back) * 300) AS window_start,
       count(*) AS txns, sum(amount)::BIGINT AS total_amount
FROM (SELECT *, unnest([0, 1]) AS back FROM transactions) GROUP BY ALL HAVING count(*) >= 3
