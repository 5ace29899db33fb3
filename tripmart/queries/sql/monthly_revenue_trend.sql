SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month_year, year(tpep_pickup_datetime)::INT AS year,
    sum(fare_amount) AS revenue, sum(fare_amount) / 1e6 AS revenue_millions
FROM uncleaned_trips
WHERE fare_amount BETWEEN 0 AND 500 AND year(tpep_pickup_datetime) BETWEEN 2022 AND 2024
GROUP BY ALL
ORDER BY month_year
