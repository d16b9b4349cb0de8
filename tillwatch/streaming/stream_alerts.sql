-- uses: screen_snapshot, lookup_profiles, ingest_members, places
SELECT v.msg_id, v.card_id, h.member_id AS holder_id, amount, transaction_dt, town,
       if(known_card,
          if(over_limit, ['over_limit'], []) || if(low_score, ['low_score'], []) || if(too_fast, ['too_fast'], []),
          ['unknown_card']) AS reasons
FROM screen_snapshot v JOIN lookup_profiles USING (msg_id)
LEFT JOIN ingest_members h ON h.card_id = v.card_id
LEFT JOIN places USING (postcode)
WHERE status = 'FRAUD'
