SELECT * EXCLUDE (line), if(regexp_full_match(line, '(("[^"]*")*([^",][^,]*)?,)*'), list_transform(
    regexp_extract_all(line, '(("[^"]*")*([^",][^,]*)?),', 1),
    lambda field: if(field LIKE '"%', replace(regexp_extract(field, '^(?:"[^"]*")+')[2:-2], '""', '"')
            || regexp_replace(field, '^(?:"[^"]*")+', ''), field)
), NULL) AS fields
FROM (SELECT *, if(line_no = 1, lower(ltrim(line_text, chr(65279))), line_text) || ',' AS line FROM trip_csv_lines)
