SELECT file_name, line_no,
    max(whole) FILTER (name = 'vendorid') AS vendorid,
    max(moment) FILTER (name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
    max(moment) FILTER (name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
    max(number) FILTER (name = 'passenger_count') AS passenger_count,
    max(number) FILTER (name = 'trip_distance') AS trip_distance,
    max(number) FILTER (name = 'ratecodeid') AS ratecodeid,
    max(nullif(field, '')) FILTER (name = 'store_and_fwd_flag') AS store_and_fwd_flag,
    max(whole) FILTER (name = 'pulocationid') AS pulocationid,
    max(whole) FILTER (name = 'dolocationid') AS dolocationid,
    max(whole) FILTER (name = 'payment_type') AS payment_type,
    max(number) FILTER (name = 'fare_amount') AS fare_amount,
    max(number) FILTER (name = 'extra') AS extra,
    max(number) FILTER (name = 'mta_tax') AS mta_tax,
    max(number) FILTER (name = 'tip_amount') AS tip_amount,
    max(number) FILTER (name = 'tolls_amount') AS tolls_amount,
    max(number) FILTER (name = 'improvement_surcharge') AS improvement_surcharge,
    max(number) FILTER (name = 'total_amount') AS total_amount,
    max(number) FILTER (name = 'congestion_surcharge') AS congestion_surcharge,
    if(bool_or(name = 'airport_fee'), max(number) FILTER (name = 'airport_fee'), 0) AS airport_fee,
    try_cast(max(whole) FILTER (name = 'year') AS INT) AS year,
    try_cast(max(whole) FILTER (name = 'month') AS INT) AS month
FROM extract_values
GROUP BY file_name, line_no
