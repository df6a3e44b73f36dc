-- Per patient: paid total (0 when nothing reads), the headroom below 300,000 and whether it is exceeded.
WITH paid AS (
  SELECT e506_01 AS patient_id,
         CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(d506_24, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                                THEN TRY_CAST(regexp_replace(d506_24, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS DECIMAL(18,4)) AS paid_total
  FROM settlement_records
  WHERE e506_01 IS NOT NULL
  GROUP BY e506_01
)
SELECT patient_id, paid_total, CAST(300000 - paid_total AS DECIMAL(18,4)) AS headroom, paid_total > 300000 AS over_cap
FROM paid
