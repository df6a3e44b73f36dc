-- One row per charge line of each usable message, with its 1-based position.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
lines AS (
  SELECT msg_id, unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS l,
         unnest(range(1, CAST(json_array_length(value, '$.d505BeanList') AS BIGINT) + 1)) AS pos
  FROM usable WHERE json_type(value, '$.d505BeanList') = 'ARRAY'
)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, l->>'d505_01' AS d505_01, l->>'e505_01' AS e505_01,
       l->>'e505_02' AS e505_02, l->>'d505_13' AS d505_13, l->>'e505_06' AS e505_06, l->>'d505_03' AS d505_03
FROM lines
