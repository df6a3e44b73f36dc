-- Per claim id of the staged lines that are one JSON object: rows in each verdict folder, files, first write.
WITH recs AS (
  SELECT file_path, line_no, file_time, regexp_replace(record, '\r$', '') AS rec,
         regexp_extract(file_path, '/(adopt|noadopt)/[^/]*$', 1) AS verdict
  FROM archive_staging
),
valid AS (SELECT * FROM recs WHERE json_valid(rec)),
objects AS (SELECT *, rec->>'$.d504_01' AS claim_id FROM valid WHERE json_type(rec) = 'OBJECT')
SELECT claim_id, count(*) FILTER (WHERE verdict = 'adopt') AS adopt_rows,
       count(*) FILTER (WHERE verdict = 'noadopt') AS noadopt_rows,
       count(DISTINCT file_path) AS files, min(file_time) AS first_written
FROM objects WHERE claim_id IS NOT NULL
GROUP BY claim_id
