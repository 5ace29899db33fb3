SELECT coalesce(file_month, 'all') AS file_month, count(*) AS raw_rows,
    count(*) FILTER (len(cleaning_faults) = 0) AS clean_rows, count(*) FILTER (len(faults) = 0) AS loaded_rows,
    100 * clean_rows / nullif(raw_rows, 0) AS retained_pct
FROM uncleaned_trips
GROUP BY ROLLUP (file_month)
