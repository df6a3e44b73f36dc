-- Per claim id the usable row with the latest arrival, then highest msg_id, then greatest text, and the usable row count.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
),
r AS (
  SELECT *, value->>'$.d504Bean.d504_01' AS claim_id,
         row_number() OVER (PARTITION BY value->>'$.d504Bean.d504_01' ORDER BY arrival_time DESC, msg_id DESC, value DESC) AS rn,
         count(*) OVER (PARTITION BY value->>'$.d504Bean.d504_01') AS copies
  FROM usable
)
SELECT claim_id, msg_id, arrival_time, value, copies FROM r WHERE rn = 1
