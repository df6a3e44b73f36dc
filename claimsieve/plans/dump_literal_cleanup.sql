-- Each values line of both dumps with its values reduced to plain text: to_date('v', 'f') gives v,
-- a quoted string its content with '' as ', anything else its trimmed text.
WITH lines AS (
  SELECT dump_file, line_no, line FROM header_dump WHERE starts_with(line, 'values')
  UNION ALL
  SELECT dump_file, line_no, line FROM line_dump WHERE starts_with(line, 'values')
)
SELECT dump_file, line_no,
       list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                          THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                          WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                          THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                          ELSE p END) AS "values"
FROM lines
