-- Each usable header row with the audited fields typed: leading d-M-yyyy dates, stay as a number,
-- codes and ids as sent.
WITH usable AS (
  SELECT msg_id, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
)
SELECT msg_id, value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_02' AS patient_id,
       CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_11', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS admit_date,
       CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_12', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS discharge_date,
       value->>'$.d504Bean.d504_12' AS discharge_text,
       CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stay_days,
       value->>'$.d504Bean.d504_14' AS hospital_id, value->>'$.d504Bean.d504_20' AS exemption_code,
       value->>'$.d504Bean.d504_21' AS diagnosis_code
FROM usable
