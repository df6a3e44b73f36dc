-- Per (source, field): date values in total, missing (null or blank), strictly dd-MM-yyyy and real,
-- with a real leading d-M-yyyy date, and the rest as invalid.
WITH parsed AS (
  SELECT value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
),
vals AS (
  SELECT 'messages' AS source, 'd504_11' AS field, value->>'$.d504Bean.d504_11' AS x FROM parsed
  UNION ALL SELECT 'messages', 'd504_12', value->>'$.d504Bean.d504_12' FROM parsed
  UNION ALL
  SELECT 'messages', 'd505_13', l->>'d505_13'
  FROM (SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS l
        FROM parsed WHERE json_type(value, '$.d505BeanList') = 'ARRAY')
  UNION ALL SELECT 'history', 'd504_11', d504_11 FROM stay_history
  UNION ALL SELECT 'history', 'd504_12', d504_12 FROM stay_history
  UNION ALL SELECT 'settlements', 'd506_13', d506_13 FROM settlement_records
),
judged AS (
  SELECT source, field,
         x IS NULL OR regexp_replace(x, '^\s+|\s+$', '', 'g') = '' AS missing,
         coalesce(regexp_full_match(x, '\d{2}-\d{2}-\d{4}') AND try_strptime(x, '%d-%m-%Y') IS NOT NULL, false) AS strict,
         try_strptime(regexp_extract(x, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') IS NOT NULL AS lenient
  FROM vals
)
SELECT source, field, count(*) AS total, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE strict) AS strict, count(*) FILTER (WHERE lenient) AS lenient,
       count(*) - count(*) FILTER (WHERE missing) - count(*) FILTER (WHERE lenient) AS invalid
FROM judged GROUP BY source, field
