SELECT count(*) AS total_rows, count(*) FILTER (fare_amount < 0) AS negative_fares,
    count(*) FILTER (passenger_count = 0) AS zero_passengers, count(*) - count(passenger_count) AS null_passengers,
    min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM uncleaned_trips
