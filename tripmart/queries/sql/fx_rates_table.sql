SELECT fetch_id, entry.key AS currency, base, rate_date, entry.value::DOUBLE AS rate
FROM (
    SELECT *, unnest(map_entries(try_cast(answer -> '$.rates' AS MAP(VARCHAR, JSON)))) AS entry
    FROM rate_answers
    WHERE json_type(answer, '$.rates') = 'OBJECT'
)
WHERE json_type(entry.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
