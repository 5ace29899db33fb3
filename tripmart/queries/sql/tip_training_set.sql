SELECT pickup_dt, hour, dayofweek, pulocationid, dolocationid, trip_distance,
    trunc(passenger_count)::BIGINT AS passenger_count,
    fare_amount, trunc(ratecodeid)::BIGINT AS ratecodeid, duration_min, tip_amount
FROM clean_trips_export
WHERE payment_type = 1 AND tip_amount BETWEEN 0 AND 50
