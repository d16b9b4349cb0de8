-- uses: messages, places
SELECT postcode, if(located IS NULL, 'absent', 'bad_coordinates') AS reason,
       count(*) FILTER (NOT live) AS txns, count(*) FILTER (live) AS messages, count(DISTINCT card_id) AS cards
FROM (
  SELECT postcode, card_id, false AS live FROM card_transactions UNION ALL SELECT postcode, card_id, true FROM messages)
LEFT JOIN places USING (postcode)
WHERE postcode IS NOT NULL AND located IS NOT TRUE GROUP BY ALL
