SELECT tpep_pickup_datetime, pulocationid, dolocationid, payment_type, fare_amount,
    pickup.zone AS pickup_zone, pickup.borough AS pickup_borough,
    dropoff.zone AS dropoff_zone, dropoff.borough AS dropoff_borough, payment_desc
FROM uncleaned_trips
LEFT JOIN zones AS pickup ON pulocationid = pickup.zone_id
LEFT JOIN zones AS dropoff ON dolocationid = dropoff.zone_id
LEFT JOIN payment_codes ON payment_type = payment_type_id
