-- Every settlement row with its audited fields typed.
SELECT d506_01 AS settlement_id, d506_02 AS claim_id, e506_01 AS patient_id,
       CASE WHEN regexp_full_match(regexp_replace(d506_24, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(regexp_replace(d506_24, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS paid_amount,
       CASE WHEN regexp_full_match(regexp_replace(d506_25, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(d506_25, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS settlement_flag, CAST(try_strptime(regexp_extract(d506_13, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE) AS settled_on
FROM settlement_records
