-- The data lines of the history file, numbered and typed, with the text of their fields.
WITH split AS (
  SELECT line_id, string_split(regexp_replace(raw_line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), ',') AS fields
  FROM history_lines)
SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_key,
       nullif(fields[1], '') AS card_id,
       TRY_CAST(regexp_extract(fields[2], '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS member_id,
       TRY_CAST(regexp_extract(fields[3], '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS amount,
       TRY_CAST(regexp_extract(fields[4], '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS postcode,
       TRY_CAST(regexp_extract(fields[5], '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) AS pos_id,
       CASE WHEN strftime(try_strptime(fields[6], '%d-%m-%Y %H:%M:%S'), '%d-%m-%Y %H:%M:%S') = fields[6]
             AND fields[6][7:10] <> '0000'
            THEN timezone('UTC', try_strptime(fields[6], '%d-%m-%Y %H:%M:%S')) END AS transaction_dt,
       nullif(fields[7], '') AS status,
       fields
FROM split WHERE fields[1] <> 'card_id' AND len(fields) >= 7
