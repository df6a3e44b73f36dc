-- Message rows the audit cannot use, with the reason.
WITH valid AS (
  SELECT msg_id, value, arrival_time FROM claim_messages WHERE json_valid(value)
),
usable AS (
  SELECT msg_id FROM valid
  WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
parsed AS (
  SELECT msg_id FROM valid
  WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
)
SELECT msg_id,
       CASE WHEN msg_id IN (SELECT msg_id FROM parsed) THEN 'missing_claim_id' ELSE 'unparseable' END AS reason,
       value, arrival_time
FROM claim_messages
WHERE msg_id NOT IN (SELECT msg_id FROM usable)
