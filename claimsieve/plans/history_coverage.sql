-- Distinct (claim, patient) of usable headers whose claim has a line and whose patient has a stay and a settlement.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
h AS (SELECT DISTINCT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id FROM usable),
l AS (
  SELECT DISTINCT x->>'d505_01' AS claim_id
  FROM (SELECT unnest(CAST(json_extract(value, '$.d505BeanList') AS JSON[])) AS x
        FROM usable WHERE json_type(value, '$.d505BeanList') = 'ARRAY')
)
SELECT claim_id, patient_id FROM h
WHERE claim_id IN (SELECT claim_id FROM l)
  AND patient_id IN (SELECT d504_02 FROM stay_history)
  AND patient_id IN (SELECT e506_01 FROM settlement_records)
