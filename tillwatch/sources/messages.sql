-- The feed, decoded.
WITH spans AS (
  SELECT msg_id, regexp_extract(replace(payload, '\"', '"'), '\{[^\r\n]*\}') AS span FROM pos_messages),
candidates AS (
  SELECT msg_id, string_split(span, '}') AS pieces, unnest(range(1, len(pieces))) AS braces FROM spans),
objects AS (
  SELECT msg_id, arg_min(text, braces) AS object
  FROM (SELECT *, array_to_string(pieces[:braces], '}') || '}' AS text FROM candidates)
  WHERE json_valid(text) GROUP BY msg_id),
texts AS (
  SELECT msg_id, received_at, object ->> 'card_id' AS card, object ->> 'member_id' AS member,
         object ->> 'amount' AS money, object ->> 'postcode' AS place, object ->> 'pos_id' AS terminal,
         object ->> 'transaction_dt' AS clock
  FROM pos_messages LEFT JOIN objects USING (msg_id))
SELECT msg_id, received_at, card AS card_id,
       TRY_CAST(regexp_extract(member, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS member_id,
       TRY_CAST(regexp_extract(money, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS amount,
       TRY_CAST(regexp_extract(place, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS postcode,
       TRY_CAST(regexp_extract(terminal, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS pos_id,
       CASE WHEN strftime(try_strptime(clock, '%d-%m-%Y %H:%M:%S'), '%d-%m-%Y %H:%M:%S') = clock
             AND clock[7:10] <> '0000'
            THEN timezone('UTC', try_strptime(clock, '%d-%m-%Y %H:%M:%S')) END AS transaction_dt,
       card IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL AS is_complete
FROM texts
