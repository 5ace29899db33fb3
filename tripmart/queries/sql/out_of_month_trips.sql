SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    date_diff('month', tpep_pickup_datetime, (file_month || '-01')::TIMESTAMP)::INT AS months_late,
    count(*) AS trips, coalesce(sum(fare_amount), 0) AS revenue,
    year(tpep_pickup_datetime) BETWEEN 2022 AND 2024 AS in_period
FROM uncleaned_trips
WHERE pickup_month <> file_month
GROUP BY ALL
