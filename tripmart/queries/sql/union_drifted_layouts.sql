SELECT * EXCLUDE (duration_min) RENAME (
    vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    ratecodeid AS ratecode_id, pulocationid AS pu_location_id, dolocationid AS do_location_id,
    payment_type AS payment_type_id
)
FROM delivered_trips
