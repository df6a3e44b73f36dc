-- Each distinct raw text of the numeric fields with how it reads as a number and how often it occurs.
WITH parsed AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
),
raw AS (
  SELECT 'd504_13' AS field, value->>'$.d504Bean.d504_13' AS raw FROM parsed
  UNION ALL
  SELECT 'e505_06', x->>'e505_06'
  FROM (SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS x
        FROM parsed WHERE json_type(value, '$.d505BeanList') = 'ARRAY')
  UNION ALL SELECT 'd506_24', d506_24 FROM settlement_records
  UNION ALL SELECT 'd506_25', d506_25 FROM settlement_records
)
SELECT field, raw, CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, count(*) AS occurrences
FROM raw GROUP BY field, raw
