-- Groups of two or more files in one verdict folder whose non-empty records (one trailing CR
-- removed) are identical in line order.
WITH recs AS (
  SELECT file_path, line_no, regexp_extract(file_path, '/(adopt|noadopt)/[^/]*$', 1) AS verdict,
         regexp_replace(record, '\r$', '') AS rec
  FROM archive_staging
),
files AS (
  SELECT file_path, verdict, list(rec ORDER BY line_no) AS content, count(*) AS n
  FROM recs WHERE rec <> '' GROUP BY file_path, verdict
)
SELECT verdict, list_sort(list(file_path)) AS files, CAST(any_value(n) AS INTEGER) AS records
FROM files GROUP BY verdict, content HAVING count(*) >= 2
