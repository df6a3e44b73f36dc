-- Every distinct usable (claim, patient, admission) paired with each stay of the same patient, with the gap in days.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
c AS (
  SELECT DISTINCT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id,
         value->>'$.d504Bean.d504_11' AS admit_text
  FROM usable
)
SELECT c.claim_id, s.d504_01 AS history_claim_id,
       CAST(date_diff('day', CAST(try_strptime(regexp_extract(s.d504_12, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE), CAST(try_strptime(regexp_extract(c.admit_text, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE)) AS INTEGER) AS gap_days
FROM c JOIN stay_history s ON c.patient_id = s.d504_02
