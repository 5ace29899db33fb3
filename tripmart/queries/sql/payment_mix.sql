SELECT payment_type, payment_desc, count(*) AS trips, 100 * count(*) / (SELECT count(*) FROM raw_trips) AS share_pct
FROM enrich_trip_zones
GROUP BY payment_type, payment_desc
