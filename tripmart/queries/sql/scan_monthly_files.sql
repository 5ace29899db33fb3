SELECT file_month, file_month[:4]::INT AS source_year, count(*) AS row_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(*) FILTER (year(tpep_pickup_datetime) <> file_month[:4]::INT) AS other_year_rows
FROM raw_trips
WHERE file_month[:4] IN ('2023', '2024')
GROUP BY file_month
