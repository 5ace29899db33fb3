SELECT tpep_pickup_datetime, trip_distance, fare_amount, tip_amount,
    hour(tpep_pickup_datetime)::INT AS hour, (isodow(tpep_pickup_datetime) - 1)::INT AS dayofweek,
    dayname(tpep_pickup_datetime) AS day_name, strftime(tpep_pickup_datetime, '%Y-%m') AS month_year,
    duration_min, tip_pct, price_per_mile,
    CASE WHEN trip_distance < 1 THEN '0-1 milla' WHEN trip_distance < 3 THEN '1-3 millas'
         WHEN trip_distance < 5 THEN '3-5 millas' WHEN trip_distance < 10 THEN '5-10 millas'
         ELSE '10+ millas' END AS distance_band
FROM uncleaned_trips
