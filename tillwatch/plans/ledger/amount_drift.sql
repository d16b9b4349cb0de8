-- uses: messages, places
WITH sorted AS (SELECT list(amount ORDER BY amount) AS amounts FROM card_transactions WHERE amount IS NOT NULL),
cuts AS (
  SELECT unnest(list_transform(range(1, 10), lambda k: amounts[(k * len(amounts) + 9) // 10])) AS cut FROM sorted),
binned AS (
  SELECT coalesce(area, 'unknown') AS area, live, (SELECT count(*) FROM cuts WHERE cut < amount) AS bin
  FROM (
    SELECT postcode, amount, false AS live FROM card_transactions UNION ALL SELECT postcode, amount, true FROM messages)
  LEFT JOIN places USING (postcode) WHERE amount IS NOT NULL),
shares AS (
  SELECT area, count(*) FILTER (NOT live) AS txns, count(*) FILTER (live) AS live_txns,
         (count(*) FILTER (NOT live AND bin = wanted) + 0.5) / (txns + 5) AS p,
         (count(*) FILTER (live AND bin = wanted) + 0.5) / (live_txns + 5) AS q
  FROM (SELECT *, unnest(range(10)) AS wanted FROM binned) GROUP BY area, wanted)
SELECT area, txns, live_txns AS messages, sum((q - p) * ln(q / p)) AS psi
FROM shares WHERE txns > 0 AND live_txns > 0 GROUP BY ALL
