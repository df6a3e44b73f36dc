-- Distinct (claim, patient) whose paid total plus the claim's total over all parsed lines exceeds 300,000.
WITH parsed AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
),
h AS (
  SELECT DISTINCT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id
  FROM parsed WHERE regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
lt AS (
  SELECT x->>'d505_01' AS claim_id,
         CAST(sum(CASE WHEN regexp_full_match(regexp_replace(x->>'e505_06', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                  THEN TRY_CAST(regexp_replace(x->>'e505_06', '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS claim_total
  FROM (SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS x
        FROM parsed WHERE json_type(value, '$.d505BeanList') = 'ARRAY')
  GROUP BY 1
),
pt AS (
  SELECT e506_01 AS patient_id,
         CAST(sum(CASE WHEN regexp_full_match(regexp_replace(d506_24, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                  THEN TRY_CAST(regexp_replace(d506_24, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS paid_total
  FROM settlement_records GROUP BY 1
)
SELECT h.claim_id, h.patient_id, pt.paid_total, lt.claim_total
FROM h JOIN pt ON h.patient_id = pt.patient_id JOIN lt ON h.claim_id = lt.claim_id
WHERE pt.paid_total + lt.claim_total > 300000
