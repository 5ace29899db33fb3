SELECT file_month, appended, count(*) AS trips, min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id,
    sum(fare_amount)::DOUBLE AS revenue
FROM (
    SELECT *, origin = 'incoming_trips' AS appended, row_number() OVER (ORDER BY appended, file_month) AS trip_id
    FROM delivered_facts
    WHERE origin = 'raw_trips' OR file_month NOT IN (SELECT file_month FROM raw_trips)
)
GROUP BY ALL
