SELECT * EXCLUDE (origin, file_month)
FROM outlying_facts
WHERE origin = 'raw_trips'
ORDER BY z_score DESC, fare_amount DESC, pickup_datetime, pu_location_id, do_location_id, trip_distance
LIMIT 50
