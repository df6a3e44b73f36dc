-- Per line claim id of the kept line tuples: their e505_01 keys in file order and their count.
WITH t AS (
  SELECT dump_file, line_no,
         list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1),
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                          THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                          WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                          THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                          ELSE p END) AS v
  FROM line_dump WHERE starts_with(line, 'values')
)
SELECT v[1] AS claim_id, list(v[2] ORDER BY dump_file, line_no) AS line_keys, CAST(count(*) AS INTEGER) AS lines
FROM t WHERE len(v) = 44 GROUP BY v[1]
