-- The compacted archive's content: every non-empty staged record (one trailing CR removed)
-- under its verdict folder, with how often it occurs.
WITH recs AS (
  SELECT regexp_extract(file_path, '/(adopt|noadopt)/[^/]*$', 1) AS verdict,
         regexp_replace(record, '\r$', '') AS rec
  FROM archive_staging
)
SELECT verdict, rec AS record, count(*) AS occurrences FROM recs WHERE rec <> '' GROUP BY verdict, rec
