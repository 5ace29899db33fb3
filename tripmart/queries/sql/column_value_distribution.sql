SELECT column_name, number AS value, count(*) AS row_count, 100 * count(*)
    / (SELECT count(*) FROM raw_trips) AS share_pct,
    (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS frequency_rank
FROM trip_cells
WHERE column_name NOT LIKE 'tpep%' AND column_name NOT LIKE '%flag'
GROUP BY column_name, number
