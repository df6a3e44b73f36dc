-- Claim id and hospital of each staged line (trailing CR removed) that is exactly one JSON object.
WITH recs AS (
  SELECT file_path, line_no, regexp_replace(record, '\r$', '') AS rec FROM archive_staging
),
valid AS (SELECT file_path, line_no, rec FROM recs WHERE json_valid(rec)),
objects AS (SELECT file_path, line_no, rec FROM valid WHERE json_type(rec) = 'OBJECT')
SELECT file_path, line_no, rec->>'$.d504_01' AS claim_id, rec->>'$.d504_14' AS hospital_id FROM objects
