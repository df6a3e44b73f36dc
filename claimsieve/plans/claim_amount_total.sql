-- Per line claim id: the sum of readable amounts over the lines of every parsed message, and the line count.
WITH parsed AS (
  SELECT value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
),
lines AS (
  SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS l
  FROM parsed WHERE json_type(value, '$.d505BeanList') = 'ARRAY'
)
SELECT l->>'d505_01' AS claim_id,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(l->>'e505_06', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     THEN TRY_CAST(regexp_replace(l->>'e505_06', '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS total,
       count(*) AS lines
FROM lines
WHERE l->>'d505_01' IS NOT NULL
GROUP BY l->>'d505_01'
