-- Delivered trips with their ratios and the names of the rules that they break.
SELECT *,
    if(fare_amount > 0, round_even(tip_amount / fare_amount * 100 * 100, 0) / 100, 0) AS tip_pct,
    if(trip_distance > 0, fare_amount / trip_distance, 0) AS exact_price_per_mile,
    round_even(exact_price_per_mile * 10000, 0) / 10000 AS price_per_mile,
    list_filter([
        if(fare_amount BETWEEN 0 AND 500, NULL, 'fare'),
        if(passenger_count > 0, NULL, 'passengers'),
        if(trip_distance BETWEEN 1e-3 AND 200, NULL, 'distance'),
        if(duration_min BETWEEN 1 AND 300, NULL, 'duration'),
        if(year(tpep_pickup_datetime) BETWEEN 2022 AND 2024, NULL, 'year'),
        if(list_count([tip_amount, pulocationid, dolocationid, payment_type, ratecodeid]) = 5, NULL, 'required')
    ], lambda rule: rule IS NOT NULL) AS cleaning_faults,
    list_filter([
        if(pulocationid BETWEEN 1 AND 265, NULL, 'pickup_zone'),
        if(dolocationid BETWEEN 1 AND 265, NULL, 'dropoff_zone'),
        if(ratecodeid BETWEEN 1 AND 6, NULL, 'rate_code'),
        if(payment_type BETWEEN 1 AND 6, NULL, 'payment'),
        if(vendorid IN (1, 2), NULL, 'vendor')
    ], lambda rule: rule IS NOT NULL) AS key_faults
FROM delivered_trips
