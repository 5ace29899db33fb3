SELECT origin, file_month, pickup_datetime, pu_location_id::INT AS pu_location_id,
    do_location_id::INT AS do_location_id,
    trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount, round(z, 2) AS z_score
FROM (
    SELECT *, (fare_amount - (SELECT avg(fare_amount) FROM facts))
        / (SELECT nullif(stddev_samp(fare_amount), 0) FROM facts) AS z
    FROM delivered_facts
)
WHERE abs(z) > 3
