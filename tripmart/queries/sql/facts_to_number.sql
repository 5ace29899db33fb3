SELECT file_month, pickup_datetime, dropoff_datetime,
    pu_location_id::INT AS pu_location_id, do_location_id::INT AS do_location_id, fare_amount::DOUBLE AS fare_amount
FROM facts
