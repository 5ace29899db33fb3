SELECT column_name, count(text) AS valid_count, count(*) - count(text) AS missing_count,
    count(DISTINCT text) AS distinct_count, count(text) FILTER (occurrences = 1) AS unique_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, text) AS occurrences FROM trip_cells)
GROUP BY column_name
