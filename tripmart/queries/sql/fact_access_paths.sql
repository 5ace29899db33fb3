SELECT lookup, count(fare_amount) AS trips, coalesce(sum(fare_amount), 0)::DOUBLE AS revenue
FROM (SELECT unnest(['pickup_time', 'pickup_zone', 'dropoff_zone', 'payment', 'year_month', 'hour']) AS lookup)
LEFT JOIN (
    SELECT fare_amount, unnest([
        if(pickup_datetime::DATE BETWEEN '2023-03-06' AND '2023-03-12', 'pickup_time', NULL),
        if(pu_location_id = 147, 'pickup_zone', NULL),
        if(do_location_id = 41, 'dropoff_zone', NULL),
        if(payment_type_id = 2, 'payment', NULL),
        if(year = 2024 AND month = 6, 'year_month', NULL),
        if(hour = 18, 'hour', NULL)
    ]) AS lookup
    FROM facts
) USING (lookup)
GROUP BY lookup
