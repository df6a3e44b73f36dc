-- Every kept header tuple as a claim-topic message: key = claim id, value = the envelope with all
-- header fields and, in file order, its lines with all line fields (list left out without lines).
WITH h AS (
  SELECT dump_file, line_no, v FROM (
    SELECT dump_file, line_no,
           list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
               ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1),
               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
             lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                            THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                            WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                            THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                            ELSE p END) AS v
    FROM header_dump WHERE starts_with(line, 'values'))
  WHERE len(v) = 65
),
l AS (
  SELECT dump_file, line_no, v FROM (
    SELECT dump_file, line_no,
           list_transform(list_transform(regexp_extract_all(',' || regexp_extract(line, '^[^(]*\((.*)\)[^)]*$', 1),
               ',\s*((?:''(?:[^'']|'''')*''|\((?:''(?:[^'']|'''')*''|[^()''])*\)|[^,''()]|[''()])*)', 1),
               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
             lambda p: CASE WHEN regexp_matches(p, '(?i)^to_date\s*\(\s*''')
                            THEN replace(regexp_extract(p, '(?i)^to_date\s*\(\s*''((?:[^'']|'''')*)''', 1), '''''', '''')
                            WHEN regexp_full_match(p, '''(?:[^'']|'''')*''')
                            THEN replace(substr(p, 2, length(p) - 2), '''''', '''')
                            ELSE p END) AS v
    FROM line_dump WHERE starts_with(line, 'values'))
  WHERE len(v) = 44
),
lj AS (
  SELECT v[1] AS claim_id, list(json_object(
      'd505_01', v[1], 'e505_01', v[2], 'd505_14', v[3], 'd505_02', v[4], 'e505_02', v[5],
      'd505_03', v[6], 'e505_03', v[7], 'd505_04', v[8], 'e505_04', v[9], 'd505_05', v[10],
      'd505_06', v[11], 'd505_07', v[12], 'd505_08', v[13], 'd505_09', v[14], 'd505_10', v[15],
      'd505_12', v[16], 'd505_13', v[17], 'e505_05', v[18], 'e505_06', v[19], 'e505_07', v[20],
      'e505_08', v[21], 'e505_09', v[22], 'e505_99', v[23], 'e505_10', v[24], 'n505_15', v[25],
      'n505_01', v[26], 'n505_02', v[27], 'n505_11', v[28], 'n505_12', v[29], 'n505_13', v[30],
      'n505_14', v[31], 'n505_16', v[32], 'n505_17', v[33], 'n505_18', v[34], 'n505_19', v[35],
      'e505_98', v[36], 'n505_20', v[37], 'n505_21', v[38], 'n505_22', v[39], 'n505_23', v[40],
      'n505_24', v[41], 'n505_25', v[42], 'n505_26', v[43], 'e505_97', v[44]) ORDER BY dump_file, line_no) AS lines
  FROM l GROUP BY v[1]
),
hj AS (
  SELECT dump_file, line_no, v[1] AS claim_id, json_object(
      'd504_01', v[1], 'd504_02', v[2], 'd504_28', v[3], 'e504_01', v[4], 'd504_03', v[5],
      'd504_04', v[6], 'd504_05', v[7], 'd504_06', v[8], 'd504_07', v[9], 'e504_02', v[10],
      'd504_08', v[11], 'd504_09', v[12], 'd504_10', v[13], 'd504_11', v[14], 'd504_12', v[15],
      'd504_13', v[16], 'd504_14', v[17], 'd504_15', v[18], 'd504_16', v[19], 'n504_11', v[20],
      'd504_17', v[21], 'n504_12', v[22], 'd504_18', v[23], 'd504_19', v[24], 'd504_20', v[25],
      'n504_13', v[26], 'n504_14', v[27], 'n504_15', v[28], 'd504_21', v[29], 'n504_28', v[30],
      'n504_29', v[31], 'd504_22', v[32], 'd504_23', v[33], 'd504_24', v[34], 'd504_25', v[35],
      'd504_26', v[36], 'd504_27', v[37], 'e504_03', v[38], 'e504_04', v[39], 'e504_05', v[40],
      'e504_07', v[41], 'e504_08', v[42], 'e504_06', v[43], 'e504_10', v[44], 'e504_11', v[45],
      'e504_98', v[46], 'e504_99', v[47], 'e504_12', v[48], 'e504_13', v[49], 'd504_29', v[50],
      'n504_02', v[51], 'n504_16', v[52], 'n504_17', v[53], 'n504_18', v[54], 'n504_19', v[55],
      'n504_20', v[56], 'n504_21', v[57], 'n504_22', v[58], 'n504_23', v[59], 'n504_24', v[60],
      'n504_25', v[61], 'n504_26', v[62], 'n504_27', v[63], 'e504_97', v[64], 'n504_99', v[65]) AS header FROM h
)
SELECT hj.claim_id AS key,
       CAST(CASE WHEN lj.lines IS NULL THEN json_object('d504Bean', hj.header)
                 ELSE json_object('d504Bean', hj.header, 'd505BeanList', to_json(lj.lines)) END AS VARCHAR) AS value
FROM hj LEFT JOIN lj ON hj.claim_id = lj.claim_id
