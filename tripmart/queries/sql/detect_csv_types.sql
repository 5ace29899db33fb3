SELECT column_name, CASE
    WHEN text_values = 0 AND timestamp_values = 0 AND decimal_values = 0 AND integer_values > 0 THEN 'bigint'
    WHEN text_values = 0 AND timestamp_values = 0 AND decimal_values > 0 THEN 'double'
    WHEN text_values = 0 AND integer_values = 0 AND decimal_values = 0 AND timestamp_values > 0 THEN 'timestamp'
    ELSE 'string'
END AS detected_type, * EXCLUDE (column_name)
FROM (
    SELECT column_name,
        count(*) FILTER (field = '') AS empty_values,
        count(*) FILTER (regexp_full_match(field, '-?\d+')) AS integer_values,
        count(*) FILTER (regexp_full_match(field, '-?\d+\.\d+')) AS decimal_values,
        count(moment) AS timestamp_values,
        count(field) - empty_values - integer_values - decimal_values - timestamp_values AS text_values
    FROM (SELECT DISTINCT unnest(fields) AS column_name FROM extract_fields WHERE line_no = 1 AND line_text <> '')
    LEFT JOIN extract_values ON name = column_name
    GROUP BY column_name
)
