-- Claim ids with more than one usable message row: rows, distinct delivery ids and texts, first and last arrival.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
)
SELECT value->>'$.d504Bean.d504_01' AS claim_id, count(*) AS rows, count(DISTINCT msg_id) AS distinct_ids,
       count(DISTINCT value) AS distinct_texts, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM usable
GROUP BY 1
HAVING count(*) > 1
