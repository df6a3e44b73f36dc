-- Distinct non-empty archive lines, one trailing CR removed.
SELECT DISTINCT regexp_replace(record, '\r$', '') AS line
FROM archive_staging
WHERE regexp_replace(record, '\r$', '') <> ''
