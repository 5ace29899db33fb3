SELECT borough, count(*) AS trips, 100 * count(*) / (SELECT count(*) FROM raw_trips) AS trip_share_pct,
    coalesce(sum(fare_amount), 0) AS revenue, avg(tip_amount) AS avg_tip,
    avg(exact_price_per_mile) AS avg_price_per_mile
FROM uncleaned_trips LEFT JOIN zones ON pulocationid = zone_id
GROUP BY borough
