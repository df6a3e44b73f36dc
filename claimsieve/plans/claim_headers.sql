-- One header row per usable message row, fields as sent.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
)
SELECT msg_id, value->>'$.d504Bean.d504_01' AS d504_01, value->>'$.d504Bean.d504_02' AS d504_02,
       value->>'$.d504Bean.d504_11' AS d504_11, value->>'$.d504Bean.d504_12' AS d504_12,
       value->>'$.d504Bean.d504_13' AS d504_13, value->>'$.d504Bean.d504_14' AS d504_14,
       value->>'$.d504Bean.d504_20' AS d504_20, value->>'$.d504Bean.d504_21' AS d504_21
FROM usable
