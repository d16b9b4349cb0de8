-- uses: history_rows
WITH cells AS (
  SELECT unnest(range(1, 8)) AS place, trim(unnest(fields[:7]), ' ') = '' AS is_empty,
         unnest([regexp_full_match(card_id, '[0-9]+'), member_id IS NOT NULL, amount IS NOT NULL, postcode IS NOT NULL,
                 pos_id IS NOT NULL, transaction_dt IS NOT NULL, status IN ('FRAUD', 'GENUINE')]) IS TRUE AS is_valid
  FROM history_rows),
names AS (
  SELECT unnest(range(1, 8)) AS place,
         unnest(['card_id', 'member_id', 'amount', 'postcode', 'pos_id', 'transaction_dt', 'status']) AS field_name)
SELECT field_name, count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (is_empty) AS n_empty,
       count(*) FILTER (NOT is_valid AND NOT is_empty) AS n_invalid
FROM names LEFT JOIN cells USING (place) GROUP BY field_name
