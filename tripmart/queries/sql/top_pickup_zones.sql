SELECT pulocationid, zone, sum(fare_amount) AS revenue,
    (row_number() OVER (ORDER BY sum(fare_amount::DECIMAL(38, 6)) DESC, pulocationid))::INT AS position
FROM uncleaned_trips JOIN zones ON pulocationid = zone_id
WHERE fare_amount BETWEEN 0 AND 500 AND zone IS NOT NULL
GROUP BY pulocationid, zone
ORDER BY position
LIMIT 20
