-- Each kept header tuple with its hospital and the number of kept line tuples of its claim (NULL if none).
WITH h AS (
  SELECT list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                          THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                          WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                          THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                          ELSE p END) AS v
  FROM header_dump WHERE starts_with(line, 'values')
),
l AS (
  SELECT list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
             ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                          THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                          WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                          THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                          ELSE p END) AS v
  FROM line_dump WHERE starts_with(line, 'values')
),
per_claim AS (SELECT v[1] AS claim_id, CAST(count(*) AS INTEGER) AS n FROM l WHERE len(v) = 44 GROUP BY 1)
SELECT h.v[1] AS claim_id, h.v[17] AS hospital_id, per_claim.n AS line_count
FROM h LEFT JOIN per_claim ON h.v[1] = per_claim.claim_id
WHERE len(h.v) = 65
