SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount, total_amount,
    copies, files, first_file, last_file, (copies - 1) * fare_amount AS excess_fare
FROM (
    SELECT * EXCLUDE (file_month), count(*) AS copies, count(DISTINCT file_month) AS files,
        min(file_month) AS first_file, max(file_month) AS last_file
    FROM delivered_trips
    WHERE origin = 'raw_trips'
    GROUP BY ALL
)
WHERE copies > 1
