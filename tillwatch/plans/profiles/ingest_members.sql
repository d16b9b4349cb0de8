WITH holders AS (
  SELECT card_id, member_id FROM card_members
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC NULLS LAST, member_id DESC NULLS LAST) = 1),
scores AS (
  SELECT * FROM member_scores WHERE NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY scored_at DESC NULLS LAST, score) = 1)
SELECT card_id, member_id, score, scored_at FROM holders LEFT JOIN scores USING (member_id)
