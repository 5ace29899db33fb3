SELECT *,
    if(regexp_full_match(field, '-?\d+'), try_cast(field AS BIGINT), NULL) AS whole,
    if(isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) AS number,
    if(regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), try_strptime(field, '%Y-%m-%d %H:%M:%S'),
        NULL) AS moment
FROM (SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS field FROM extract_lines WHERE reason IS NULL)
