-- Every usable header copy of a claim whose discharge-day pair count is 1 to 15.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
h AS (
  SELECT msg_id, value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id,
         value->>'$.d504Bean.d504_14' AS hospital_id, value->>'$.d504Bean.d504_12' AS discharge_text,
         CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stay
  FROM usable
),
l AS (
  SELECT x->>'d505_01' AS claim_id, x->>'e505_02' AS item_class, x->>'d505_13' AS line_date
  FROM (SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS x
        FROM usable WHERE json_type(value, '$.d505BeanList') = 'ARRAY')
),
ok AS (
  SELECT h.claim_id FROM h JOIN l ON h.claim_id = l.claim_id AND h.discharge_text = l.line_date
  WHERE h.stay <= 14 AND l.item_class = '0' GROUP BY h.claim_id HAVING count(*) <= 15
)
SELECT msg_id, claim_id, patient_id, hospital_id FROM h WHERE claim_id IN (SELECT claim_id FROM ok)
