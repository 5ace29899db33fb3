SELECT file_month[:4]::INT AS source_year, vendorid, tpep_pickup_datetime AS pickup_dt,
    tpep_dropoff_datetime AS dropoff_dt,
    passenger_count, trip_distance, ratecodeid, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    hour(pickup_dt)::INT AS hour, (isodow(pickup_dt) - 1)::INT AS dayofweek, dayname(pickup_dt) AS day_name,
    month(pickup_dt)::INT AS month, year(pickup_dt)::INT AS year, strftime(pickup_dt, '%Y-%m') AS month_year,
    duration_min, tip_pct, price_per_mile
FROM uncleaned_trips
WHERE len(cleaning_faults) = 0
