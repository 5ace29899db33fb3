-- One row per raw trip and column. Adding 0 turns -0 into 0.
SELECT file_month, column_name,
    if(column_name LIKE 'tpep%' OR column_name LIKE '%flag', NULL, try_cast(cell AS DOUBLE) + 0) AS number,
    coalesce(number::VARCHAR, cell) AS text
FROM (SELECT COLUMNS(* EXCLUDE (origin, duration_min))::VARCHAR FROM delivered_trips WHERE origin = 'raw_trips')
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
