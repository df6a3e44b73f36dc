-- Every stay_history row with its audited fields typed.
SELECT d504_01 AS claim_id, d504_02 AS patient_id, d504_14 AS hospital_id, d504_21 AS diagnosis_code,
       CAST(try_strptime(regexp_extract(d504_11, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS admit_date, CAST(try_strptime(regexp_extract(d504_12, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS discharge_date, CASE WHEN regexp_full_match(regexp_replace(d504_13, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(d504_13, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stay_days
FROM stay_history
