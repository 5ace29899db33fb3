SELECT fetch_id, fetched_at, answer,
    if(json_type(answer, '$.rates.MXN') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
       try_cast(answer ->> '$.rates.MXN' AS DOUBLE), NULL) AS peso_rate,
    if(json_type(answer, '$.base') = 'VARCHAR', answer ->> '$.base', NULL) AS base,
    if(regexp_full_match(answer ->> '$.date', '\d{4}-\d\d-\d\d'), try_cast(answer ->> '$.date' AS DATE),
        NULL) AS rate_date
FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM fx_snapshots)
