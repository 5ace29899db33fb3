SELECT 'fare_amount' AS column_name, count(fare_amount) AS value_count, median(fare_amount) AS median
FROM uncleaned_trips
UNION ALL SELECT 'tip_amount', count(tip_amount), median(tip_amount) FROM uncleaned_trips
UNION ALL SELECT 'trip_distance', count(trip_distance), median(trip_distance) FROM uncleaned_trips
