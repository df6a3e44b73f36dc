-- Per settled stay (d506_02): its settlement rows and whether its claim id appears in stay_history
-- and among the usable claim messages.
WITH usable AS (
  SELECT value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
ids AS (SELECT DISTINCT value->>'$.d504Bean.d504_01' AS claim_id FROM usable)
SELECT d506_02 AS claim_id, count(*) AS settlements,
       d506_02 IN (SELECT d504_01 FROM stay_history) AS in_history,
       d506_02 IN (SELECT claim_id FROM ids) AS in_messages
FROM settlement_records
WHERE d506_02 IS NOT NULL
GROUP BY d506_02
