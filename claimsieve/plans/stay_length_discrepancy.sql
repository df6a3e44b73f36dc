-- Claims (latest usable envelope) whose stated stay differs from discharge minus admission date.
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
typed AS (
  SELECT value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_14' AS hospital_id,
         CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stated_days,
         CAST(date_diff('day',
           CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_11', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE),
           CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_12', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE)) AS INTEGER) AS date_gap_days
  FROM latest
)
SELECT claim_id, hospital_id, stated_days, date_gap_days, stated_days - date_gap_days AS difference
FROM typed
WHERE stated_days IS NOT NULL AND date_gap_days IS NOT NULL AND stated_days - date_gap_days <> 0
