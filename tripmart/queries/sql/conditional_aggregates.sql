SELECT segment, count(file_month) AS trips, coalesce(sum(fare_amount), 0) AS revenue,
    avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip
FROM (SELECT unnest(['card', 'cash', 'card_no_tip', 'weekday_evening', 'long_group']) AS segment)
LEFT JOIN (
    SELECT file_month, fare_amount, tip_amount, unnest([
        if(payment_type = 1, 'card', NULL),
        if(payment_type = 2, 'cash', NULL),
        if(payment_type = 1 AND tip_amount = 0, 'card_no_tip', NULL),
        if(isodow(tpep_pickup_datetime) <= 5 AND hour(tpep_pickup_datetime) IN (16, 17, 18, 19), 'weekday_evening',
            NULL),
        if(trip_distance >= 10 AND passenger_count >= 3, 'long_group', NULL)
    ]) AS segment
    FROM uncleaned_trips
) USING (segment)
GROUP BY segment
