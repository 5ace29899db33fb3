SELECT pickup_borough, dropoff_borough, count(*) AS trips, coalesce(sum(fare_amount), 0) AS revenue
FROM enrich_trip_zones
GROUP BY ALL
