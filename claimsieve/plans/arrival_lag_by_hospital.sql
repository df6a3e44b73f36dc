-- Per hospital: usable messages with a readable discharge date, the largest lag in days from
-- discharge to arrival, and how many arrived more than 30 days after discharge.
WITH usable AS (
  SELECT value, arrival_time FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
h AS (
  SELECT value->>'$.d504Bean.d504_14' AS hospital_id,
         date_diff('day', CAST(try_strptime(regexp_extract(value->>'$.d504Bean.d504_12', '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '%d-%m-%Y') AS DATE),
                   CAST(arrival_time AS DATE)) AS lag
  FROM usable
)
SELECT hospital_id, count(*) AS messages, CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 30) AS over_30
FROM h
WHERE lag IS NOT NULL
GROUP BY hospital_id
