-- Header tuples with exactly 65 values, cleaned and named by position in the header layout.
WITH t AS (
  SELECT dump_file, line_no,
         list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                          THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                          WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                          THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                          ELSE p END) AS v
  FROM header_dump WHERE starts_with(line, 'values')
)
SELECT dump_file, line_no, v[1] AS d504_01, v[2] AS d504_02, v[14] AS d504_11, v[15] AS d504_12,
       v[16] AS d504_13, v[17] AS d504_14, v[25] AS d504_20, v[29] AS d504_21
FROM t WHERE len(v) = 65
