-- Amounts become decimals by way of their text, so that 0.995 rounds up.
SELECT origin, file_month,
    vendorid::SMALLINT AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    try_cast(duration_min::VARCHAR AS DECIMAL(8, 2)) AS duration_min,
    try_cast(trunc(passenger_count) AS SMALLINT) AS passenger_count,
    try_cast(trip_distance::VARCHAR AS DECIMAL(8, 2)) AS trip_distance,
    pulocationid::SMALLINT AS pu_location_id,
    dolocationid::SMALLINT AS do_location_id,
    trunc(ratecodeid)::SMALLINT AS ratecode_id,
    payment_type::SMALLINT AS payment_type_id,
    try_cast(try_cast(COLUMNS(['fare_amount', 'tip_amount', 'tolls_amount', 'total_amount'])::VARCHAR
        AS DECIMAL(18, 2)) AS DECIMAL(10, 2)),
    try_cast(try_cast(COLUMNS(['extra', 'mta_tax', 'improvement_surcharge', 'congestion_surcharge',
        'airport_fee'])::VARCHAR
        AS DECIMAL(18, 2)) AS DECIMAL(8, 2)),
    least(greatest(tip_pct, 0), 99999.99)::DECIMAL(10, 2) AS tip_pct,
    least(greatest(price_per_mile, 0), 99999999.9999)::DECIMAL(12, 4) AS price_per_mile,
    hour(tpep_pickup_datetime)::SMALLINT AS hour,
    (isodow(tpep_pickup_datetime) - 1)::SMALLINT AS day_of_week,
    month(tpep_pickup_datetime)::SMALLINT AS month,
    year(tpep_pickup_datetime)::SMALLINT AS year
FROM checked_trips
WHERE len(cleaning_faults) + len(key_faults) = 0
