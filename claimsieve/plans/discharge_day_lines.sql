-- Every (header, class-'0' line) pair of a claim dated on the discharge day as text,
-- over usable headers with a stay of at most 14 days.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
h AS (
  SELECT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_12' AS discharge_text,
         CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stay
  FROM usable
),
l AS (
  SELECT x->>'d505_01' AS claim_id, x->>'e505_02' AS item_class, x->>'d505_13' AS line_date, x->>'e505_01' AS line_no
  FROM (SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS x
        FROM usable WHERE json_type(value, '$.d505BeanList') = 'ARRAY')
)
SELECT h.claim_id, h.discharge_text, l.line_no
FROM h JOIN l ON h.claim_id = l.claim_id AND h.discharge_text = l.line_date
WHERE h.stay <= 14 AND l.item_class = '0'
