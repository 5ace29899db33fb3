SELECT file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
    tip_amount, total_amount, if(new_copies > old_copies, 'added', 'withdrawn') AS change, old_copies, new_copies,
    (new_copies - old_copies) * fare_amount AS fare_change
FROM (
    SELECT * EXCLUDE (origin, airport_fee), count(*) FILTER (origin = 'raw_trips') AS old_copies,
        count(*) FILTER (origin = 'incoming_trips') AS new_copies
    FROM delivered_trips
    WHERE file_month IN (SELECT file_month FROM raw_trips INTERSECT SELECT file_month FROM incoming_trips)
    GROUP BY ALL
)
WHERE old_copies <> new_copies
