-- Values lines of both dumps split into their raw value texts: commas inside single-quoted
-- strings ('' escaped) or inside parentheses do not split; each piece is trimmed.
WITH lines AS (
  SELECT 'header' AS source, dump_file, line_no, line FROM header_dump WHERE starts_with(line, 'values')
  UNION ALL
  SELECT 'line' AS source, dump_file, line_no, line FROM line_dump WHERE starts_with(line, 'values')
),
bodies AS (
  SELECT source, dump_file, line_no, regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1) AS body FROM lines
),
split AS (
  SELECT source, dump_file, line_no,
         list_transform(
           regexp_extract_all(',' || body,
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
  FROM bodies
)
SELECT source, dump_file, line_no, fields, CAST(len(fields) AS INTEGER) AS arity FROM split
