-- Each claim (latest usable envelope) paired with each other stay of its patient discharged 0 to 7
-- days before its admission, at the same hospital, or with the same diagnosis at another hospital
-- when the claim is not exempt.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY value->>'$.d504Bean.d504_01'
                                 ORDER BY arrival_time DESC, msg_id DESC, value DESC) AS rn
    FROM usable) WHERE rn = 1
),
c AS (
  SELECT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id,
         value->>'$.d504Bean.d504_14' AS hospital_id, value->>'$.d504Bean.d504_21' AS diagnosis_code,
         value->>'$.d504Bean.d504_20' AS exemption_code,
         CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_11', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS admit
  FROM latest
),
s AS (
  SELECT d504_01, d504_02, d504_14, d504_21,
         CAST(try_strptime(regexp_extract(d504_12, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS dis
  FROM stay_history
)
SELECT c.claim_id, s.d504_01 AS history_claim_id,
       CASE WHEN s.d504_14 = c.hospital_id THEN 'same_hospital' ELSE 'cross_hospital' END AS kind,
       CAST(date_diff('day', s.dis, c.admit) AS INTEGER) AS gap_days
FROM c JOIN s ON s.d504_02 = c.patient_id
WHERE s.d504_01 <> c.claim_id
  AND date_diff('day', s.dis, c.admit) BETWEEN 0 AND 7
  AND (s.d504_14 = c.hospital_id
       OR (s.d504_21 = c.diagnosis_code AND s.d504_14 <> c.hospital_id AND c.exemption_code IN ('0', '')))
