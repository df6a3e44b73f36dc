-- Claim ids sent with two or more different usable texts: the number of versions, their distinct
-- stated stays (sorted, nulls left out) and the smallest and largest line count among them.
WITH usable AS (
  SELECT value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
versions AS (
  SELECT DISTINCT value->>'$.d504Bean.d504_01' AS claim_id, value,
         value->>'$.d504Bean.d504_13' AS stay_text,
         CASE WHEN json_type(value, '$.d505BeanList') = 'ARRAY'
              THEN CAST(json_array_length(value, '$.d505BeanList') AS INTEGER) ELSE 0 END AS line_count
  FROM usable
)
SELECT claim_id, count(*) AS versions,
       list_sort(list_distinct(list(stay_text) FILTER (WHERE stay_text IS NOT NULL))) AS stay_texts,
       min(line_count) AS min_lines, max(line_count) AS max_lines
FROM versions GROUP BY claim_id HAVING count(*) >= 2
