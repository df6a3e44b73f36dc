-- Claim audit under the corrected policy, stated naively for DuckDB over the
-- views claim_messages, stay_history and settlement_records: the latest
-- envelope per claim id, its own lines, and correlated EXISTS / sum tests
-- against stays and settlements. One verdict per claim id.
WITH parsed AS (
  SELECT msg_id, arrival_time, value
  FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value->>'$.d504Bean.d504_01'
                               ORDER BY arrival_time DESC, msg_id DESC, value DESC) AS rn
  FROM parsed
),
c AS (
  SELECT msg_id, value,
         value->>'$.d504Bean.d504_01' AS claim_id,
         value->>'$.d504Bean.d504_02' AS patient_id,
         value->>'$.d504Bean.d504_14' AS hospital_id,
         value->>'$.d504Bean.d504_20' AS exemption_code,
         value->>'$.d504Bean.d504_21' AS diagnosis_code,
         CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_11', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS admit,
         CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_12', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS discharge,
         CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stay_num
  FROM ranked
  WHERE rn = 1
),
raw_lines AS (
  SELECT claim_id, unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS l
  FROM c
  WHERE json_type(value, '$.d505BeanList') = 'ARRAY'
),
lines AS (
  SELECT claim_id, l->>'e505_02' AS item_class,
         CAST(try_strptime(regexp_extract(l->>'d505_13', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS line_date,
         CASE WHEN regexp_full_match(regexp_replace(l->>'e505_06', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(l->>'e505_06', '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS amount
  FROM raw_lines
),
s AS (
  SELECT d504_01, d504_02, d504_14, d504_21,
         CAST(try_strptime(regexp_extract(d504_12, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS dis
  FROM stay_history
),
t AS (
  SELECT e506_01,
         CASE WHEN regexp_full_match(regexp_replace(d506_24, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(d506_24, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS paid,
         CASE WHEN regexp_full_match(regexp_replace(d506_25, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(d506_25, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS flag
  FROM settlement_records
),
judged AS (
  SELECT c.claim_id, c.hospital_id,
         coalesce(c.stay_num <= 14, false) AS stay_ok,
         (SELECT count(*) FROM lines l WHERE l.claim_id = c.claim_id AND l.item_class = '0'
                                         AND l.line_date = c.discharge) AS d,
         EXISTS (SELECT 1 FROM s WHERE s.d504_02 = c.patient_id AND s.d504_01 <> c.claim_id
                   AND s.d504_14 = c.hospital_id
                   AND date_diff('day', s.dis, c.admit) BETWEEN 0 AND 7) AS same_hospital,
         coalesce(c.exemption_code IN ('0', ''), false)
         AND EXISTS (SELECT 1 FROM s WHERE s.d504_02 = c.patient_id AND s.d504_01 <> c.claim_id
                       AND s.d504_21 = c.diagnosis_code AND s.d504_14 <> c.hospital_id
                       AND date_diff('day', s.dis, c.admit) BETWEEN 0 AND 7) AS cross_hospital,
         coalesce((SELECT sum(t.paid) FROM t WHERE t.e506_01 = c.patient_id), 0)
         + coalesce((SELECT sum(l.amount) FROM lines l WHERE l.claim_id = c.claim_id), 0) > 300000 AS over_cap,
         EXISTS (SELECT 1 FROM t WHERE t.e506_01 = c.patient_id AND t.flag IS NOT NULL AND t.flag <> 0) AS flagged
  FROM c
)
SELECT claim_id, hospital_id,
       CASE WHEN stay_ok AND d <= 15 AND NOT same_hospital AND NOT cross_hospital AND NOT over_cap AND NOT flagged
            THEN 'success' ELSE 'error' END AS verdict
FROM judged
