SELECT borough,
    sum(fare_amount) FILTER (year(tpep_pickup_datetime) = 2022) AS revenue_2022,
    sum(fare_amount) FILTER (year(tpep_pickup_datetime) = 2023) AS revenue_2023,
    sum(fare_amount) FILTER (year(tpep_pickup_datetime) = 2024) AS revenue_2024,
    sum(fare_amount) AS revenue_total
FROM uncleaned_trips LEFT JOIN zones ON pulocationid = zone_id
WHERE payment_type IN (1, 2) AND vendorid = 2 AND year(tpep_pickup_datetime) BETWEEN 2022 AND 2024
GROUP BY borough
