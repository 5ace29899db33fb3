SELECT hour, count(*) AS trips, avg(fare_amount::DECIMAL(38, 6)) AS avg_revenue,
    rank() OVER (ORDER BY trips DESC) = 1 AS is_busiest,
    rank() OVER (ORDER BY avg_revenue DESC) = 1 AND avg_revenue IS NOT NULL AS is_best_paying
FROM derive_trip_columns
WHERE hour IS NOT NULL
GROUP BY hour
