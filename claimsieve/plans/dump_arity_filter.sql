-- Each values line of both dumps with its number of values and whether it has exactly the
-- expected 65 (headers) or 44 (lines).
WITH lines AS (
  SELECT 'header' AS source, dump_file, line_no, line FROM header_dump WHERE starts_with(line, 'values')
  UNION ALL
  SELECT 'line' AS source, dump_file, line_no, line FROM line_dump WHERE starts_with(line, 'values')
),
counted AS (
  SELECT source, dump_file, line_no,
         CAST(len(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1)) AS INTEGER) AS arity
  FROM lines
)
SELECT source, dump_file, line_no, arity, arity = CASE source WHEN 'header' THEN 65 ELSE 44 END AS kept
FROM counted
