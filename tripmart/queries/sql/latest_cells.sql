-- One row per trip and column of the latest file of each month. The later delivery has no airport fee.
SELECT file_month, column_name, cell,
    regexp_full_match(column_name, '.*_amount|.*_surcharge|extra|mta_tax|airport_fee') AS is_price,
    if(is_price, try_cast(cell AS DOUBLE), NULL) AS price
FROM (
    SELECT COLUMNS(* EXCLUDE (duration_min))::VARCHAR FROM delivered_trips
    WHERE origin = 'incoming_trips' OR file_month NOT IN (SELECT file_month FROM incoming_trips)
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (origin, file_month))))
WHERE origin = 'raw_trips' OR column_name <> 'airport_fee'
