SELECT vendor_id, pickup_datetime, dropoff_datetime, duration_min::DOUBLE AS duration_min, passenger_count,
    trip_distance::DOUBLE AS trip_distance, pu_location_id, do_location_id, ratecode_id, payment_type_id,
    fare_amount::DOUBLE AS fare_amount, extra::DOUBLE AS extra, mta_tax::DOUBLE AS mta_tax,
    tip_amount::DOUBLE AS tip_amount, tip_pct::DOUBLE AS tip_pct, tolls_amount::DOUBLE AS tolls_amount,
    improvement_surcharge::DOUBLE AS improvement_surcharge, total_amount::DOUBLE AS total_amount,
    congestion_surcharge::DOUBLE AS congestion_surcharge, airport_fee::DOUBLE AS airport_fee,
    price_per_mile::DOUBLE AS price_per_mile, hour, day_of_week, month, year
FROM facts
