-- Each staged line without one trailing CR: three header fields when it is exactly one JSON
-- object, otherwise the line itself as corrupt.
WITH recs AS (
  SELECT file_path, line_no, regexp_replace(record, '\r$', '') AS rec FROM archive_staging
),
valid AS (SELECT file_path, line_no, rec FROM recs WHERE json_valid(rec)),
objects AS (SELECT file_path, line_no, rec FROM valid WHERE json_type(rec) = 'OBJECT')
SELECT r.file_path, r.line_no, o.rec->>'$.d504_01' AS d504_01, o.rec->>'$.d504_02' AS d504_02,
       o.rec->>'$.d504_14' AS d504_14, CASE WHEN o.rec IS NULL THEN r.rec END AS corrupt
FROM recs r LEFT JOIN objects o ON r.file_path = o.file_path AND r.line_no = o.line_no
