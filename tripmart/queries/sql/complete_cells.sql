-- One row per complete trip and correlated column, with the column's place in the matrix.
SELECT row_id, unnest(numbers) AS number, unnest(range(9)) AS place
FROM (
    SELECT row_number() OVER () AS row_id,
        [fare_amount, tip_amount, trip_distance, passenger_count, extra, mta_tax, tolls_amount, total_amount,
         congestion_surcharge] AS numbers
    FROM uncleaned_trips
)
WHERE list_count(numbers) = 9
