SELECT file_month, pickup_datetime, pu_location_id, do_location_id, payment_type_id,
    duration_min::DOUBLE AS duration_min,
    trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount, tip_amount::DOUBLE AS tip_amount, year,
    month
FROM facts
