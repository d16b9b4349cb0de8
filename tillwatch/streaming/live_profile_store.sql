-- A load is applied just before the first message of its card that was received at or after its time, or else last.
-- uses: profile_rows, messages, screen_stream_reloads, reloaded_messages
WITH applied AS (
  SELECT card_id, if(line_id IS NULL, 'initial', 'load') AS origin, line_id AS source_id, loaded_at,
         (SELECT min(msg_id) FROM messages m WHERE m.card_id = p.card_id AND m.received_at >= p.loaded_at) AS at_msg,
         ucl, score, bad_profile, last_postcode, last_ts
  FROM profile_rows p
  UNION ALL
  SELECT m.card_id, 'stream', msg_id, NULL, msg_id, ucl, score, false, postcode, transaction_dt
  FROM screen_stream_reloads JOIN reloaded_messages m USING (msg_id) WHERE status = 'GENUINE')
SELECT card_id,
       row_number() OVER (PARTITION BY card_id ORDER BY origin = 'initial', at_msg DESC NULLS FIRST, origin = 'load',
                                                        loaded_at DESC, source_id DESC)::INT AS version_no,
       origin, source_id, ucl, score, bad_profile, last_postcode, last_ts
FROM applied QUALIFY version_no <= 5
