SELECT file_month, count(*) AS row_count, count(*) - count(passenger_count) AS null_passengers,
    min(fare_amount) AS min_fare, max(fare_amount) AS max_fare, avg(fare_amount) AS avg_fare,
    least(count(*), 10000) AS sample_rows
FROM uncleaned_trips
GROUP BY file_month
