SELECT file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    pulocationid, dolocationid, payment_type, fare_amount, tip_amount,
    if(len(cleaning_faults) > 0, 'clean', 'load') AS stage, array_to_string(faults, ',') AS reasons
FROM uncleaned_trips
WHERE len(faults) > 0
