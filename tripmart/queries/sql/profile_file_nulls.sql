SELECT file_month, column_name, count(*) AS row_count, 19 AS column_count, count(*) - count(text) AS null_count,
    round_even(null_count / row_count * 100 * 100, 0) / 100 AS null_pct
FROM trip_cells
GROUP BY file_month, column_name
