-- Lines of every parsed message whose item class is exactly '0'.
WITH parsed AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
),
lines AS (
  SELECT msg_id, unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS l
  FROM parsed WHERE json_type(value, '$.d505BeanList') = 'ARRAY'
)
SELECT msg_id, l->>'d505_01' AS claim_id, l->>'e505_01' AS line_no, l->>'d505_13' AS line_date,
       l->>'e505_06' AS line_amount
FROM lines
WHERE l->>'e505_02' = '0'
