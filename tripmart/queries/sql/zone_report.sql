SELECT zone_id AS locationid, zone, borough, count(pulocationid) AS trips, coalesce(sum(fare_amount), 0) AS revenue,
    avg(tip_amount) AS avg_tip, avg(duration_min) AS avg_duration_min, avg(exact_price_per_mile) AS avg_price_per_mile,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_pct
FROM zones
LEFT JOIN (FROM uncleaned_trips WHERE year(tpep_pickup_datetime) IN (2023, 2024)) ON pulocationid = zone_id
GROUP BY zone_id, zone, borough
