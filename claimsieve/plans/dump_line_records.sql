-- Line tuples with exactly 44 values, cleaned and named by position in the line layout.
WITH t AS (
  SELECT dump_file, line_no,
         list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                          THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                          WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                          THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                          ELSE p END) AS v
  FROM line_dump WHERE starts_with(line, 'values')
)
SELECT dump_file, line_no, v[1] AS d505_01, v[2] AS e505_01, v[5] AS e505_02, v[17] AS d505_13,
       v[19] AS e505_06, v[6] AS d505_03
FROM t WHERE len(v) = 44
