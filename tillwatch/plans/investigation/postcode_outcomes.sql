-- Recorded outcomes per located postcode.
-- uses: positions
SELECT postcode, lat, lon, count(*) AS txns, count(*) FILTER (status = 'FRAUD') AS fraud_txns
FROM card_transactions JOIN positions USING (postcode) WHERE status IN ('FRAUD', 'GENUINE') GROUP BY ALL
