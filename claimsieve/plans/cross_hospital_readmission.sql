-- Claims not exempt (d504_20 '0' or '') with a stay of the same patient and diagnosis at another
-- hospital whose discharge is at most 7,000 days before the admission, with the smallest such gap.
WITH usable AS (
  SELECT value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
h AS (
  SELECT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id,
         value->>'$.d504Bean.d504_14' AS hospital_id, value->>'$.d504Bean.d504_21' AS diagnosis_code,
         value->>'$.d504Bean.d504_20' AS exemption_code,
         CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_11', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS admit
  FROM usable
),
s AS (
  SELECT d504_02, d504_14, d504_21,
         CAST(try_strptime(regexp_extract(d504_12, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS dis
  FROM stay_history
)
SELECT h.claim_id, CAST(min(date_diff('day', s.dis, h.admit)) AS INTEGER) AS min_gap_days
FROM h JOIN s ON h.patient_id = s.d504_02 AND h.diagnosis_code = s.d504_21 AND h.hospital_id <> s.d504_14
WHERE h.exemption_code IN ('0', '') AND date_diff('day', s.dis, h.admit) <= 7000
GROUP BY h.claim_id
