SELECT line_no, len(fields) AS field_count,
    if(regexp_full_match(fields[1], '-?\d+'), try_cast(fields[1] AS BIGINT), NULL) AS zone_id,
    fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM (
    SELECT line_no, if(regexp_full_match(line_text || ',', '(("[^"]*")*([^",][^,]*)?,)*'), list_transform(
        regexp_extract_all(line_text || ',', '(("[^"]*")*([^",][^,]*)?),', 1),
        lambda field: nullif(nullif(if(field LIKE '"%', replace(regexp_extract(field, '^(?:"[^"]*")+')[2:-2], '""', '"')
            || regexp_replace(field, '^(?:"[^"]*")+', ''), field), ''), 'N/A')
    ), NULL) AS fields
    FROM zone_csv_lines
    WHERE line_no > 1 AND line_text <> ''
)
