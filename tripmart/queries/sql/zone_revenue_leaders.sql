SELECT zone, count(*) AS trips, coalesce(sum(fare_amount::DECIMAL(38, 6)), 0)::DOUBLE AS revenue,
    (row_number() OVER (ORDER BY revenue DESC, zone))::INT AS position
FROM uncleaned_trips JOIN zones ON pulocationid = zone_id
WHERE zone IS NOT NULL
GROUP BY zone
ORDER BY position
LIMIT 10
