SELECT pickup_datetime, vendor_name, payment_desc, ratecode_desc,
    pickup.zone AS pickup_zone, pickup.borough AS pickup_borough,
    dropoff.zone AS dropoff_zone, dropoff.borough AS dropoff_borough,
    fare_amount::DOUBLE AS fare_amount, tip_amount::DOUBLE AS tip_amount
FROM facts
LEFT JOIN vendor_codes USING (vendor_id)
LEFT JOIN payment_codes USING (payment_type_id)
LEFT JOIN rate_codes USING (ratecode_id)
LEFT JOIN zones AS pickup ON pu_location_id = pickup.zone_id
LEFT JOIN zones AS dropoff ON do_location_id = dropoff.zone_id
