-- uses: screen_stream_ledger, screen_stream_profiles, ingest_members
WITH remaining AS (
  SELECT * FROM screen_stream_ledger
  QUALIFY row_number() OVER (PARTITION BY card_id, member_id, amount, postcode, pos_id, transaction_dt
                             ORDER BY origin DESC, source_id DESC) = 1),
newest AS (
  SELECT * FROM remaining WHERE status = 'GENUINE' AND amount IS NOT NULL AND transaction_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC, origin DESC, source_id DESC) <= 10),
limits AS (SELECT card_id, count(*) AS n, avg(amount) + 3 * stddev_pop(amount) AS ucl FROM newest GROUP BY card_id),
counts AS (SELECT card_id, count(*) AS n FROM remaining GROUP BY card_id)
SELECT card_id, coalesce(counts.n, 0) AS txns, coalesce(l.n, 0)::INT AS n_amounts,
       coalesce(l.ucl, p.ucl) AS ucl, coalesce(h.score, p.score) AS score,
       (coalesce(l.ucl, p.ucl) IS NULL AND lower(trim(coalesce(cells.ucl, ''), ' ')) NOT IN ('', 'nan'))
         OR (coalesce(h.score, p.score) IS NULL AND lower(trim(coalesce(cells.score, ''), ' ')) NOT IN ('', 'nan'))
         AS bad_profile,
       last_postcode, last_ts
FROM screen_stream_profiles p JOIN card_profiles cells USING (card_id) LEFT JOIN limits l USING (card_id)
LEFT JOIN counts USING (card_id) LEFT JOIN ingest_members h USING (card_id)
