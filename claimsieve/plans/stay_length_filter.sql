-- Usable header rows whose stated stay reads as a number of at most 14.
WITH usable AS (
  SELECT msg_id, arrival_time, value FROM claim_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.d504Bean') = 'OBJECT'
    AND regexp_replace(coalesce(value->>'$.d504Bean.d504_01', ''), '^\s+|\s+$', '', 'g') <> ''
)
SELECT msg_id, value->>'$.d504Bean.d504_01' AS claim_id, value->>'$.d504Bean.d504_13' AS stay_text,
       CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stay_days
FROM usable
WHERE CASE WHEN regexp_full_match(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(value->>'$.d504Bean.d504_13', '^\s+|\s+$', '', 'g') AS DOUBLE) END <= 14
