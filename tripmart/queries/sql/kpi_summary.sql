SELECT count(*) AS trips, coalesce(sum(fare_amount), 0) AS revenue, avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip
FROM uncleaned_trips
