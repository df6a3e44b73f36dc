-- Per patient: the sum of readable paid amounts over all settlement rows, and the row count.
SELECT e506_01 AS patient_id,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(d506_24, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     THEN TRY_CAST(regexp_replace(d506_24, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS paid_total,
       count(*) AS settlements
FROM settlement_records
WHERE e506_01 IS NOT NULL
GROUP BY e506_01
