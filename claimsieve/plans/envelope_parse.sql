-- Each message row: whether it is one JSON object with an object d504Bean; if so its claim id and
-- number of lines, otherwise the text as corrupt.
WITH valid AS (SELECT msg_id, value FROM claim_messages WHERE json_valid(value)),
ok AS (
  SELECT msg_id, value->>'$.d504Bean.d504_01' AS claim_id,
         CASE WHEN json_type(value, '$.d505BeanList') = 'ARRAY'
              THEN CAST(json_array_length(value, '$.d505BeanList') AS INTEGER) ELSE 0 END AS line_count
  FROM valid WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
),
ok_ids AS (SELECT DISTINCT msg_id FROM ok)
SELECT msg_id, true AS ok, claim_id, line_count, CAST(NULL AS VARCHAR) AS corrupt
FROM ok
UNION ALL
SELECT msg_id, false, NULL, NULL, value FROM claim_messages WHERE msg_id NOT IN (SELECT msg_id FROM ok_ids)
