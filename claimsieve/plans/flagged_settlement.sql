-- Claims whose patient has settlement rows with a flag that reads as a non-zero number.
WITH usable AS (
  SELECT value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
h AS (
  SELECT DISTINCT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id FROM usable
),
f AS (
  SELECT e506_01, count(*) AS flagged_rows
  FROM settlement_records
  WHERE (CASE WHEN regexp_full_match(regexp_replace(d506_25, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(d506_25, '^\s+|\s+$', '', 'g') AS DOUBLE) END) <> 0
  GROUP BY e506_01
)
SELECT h.claim_id, max(f.flagged_rows) AS flagged_rows
FROM h JOIN f ON h.patient_id = f.e506_01
GROUP BY h.claim_id
