-- Measures as integers. A mean of a sum s over n rows, halves away from zero, is sign(s) * ((2|s| + n) // 2n).
SELECT * REPLACE (year::INT AS year, month::INT AS month, hour::INT AS hour, payment_type_id::INT AS payment_type_id),
    (fare_amount * 100)::BIGINT AS fare, (tip_amount * 100)::BIGINT AS tip,
    (tip_pct * 100)::BIGINT AS pct, (duration_min * 100)::BIGINT AS duration
FROM facts LEFT JOIN zones ON pu_location_id = zone_id
