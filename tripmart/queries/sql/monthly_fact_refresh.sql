SELECT file_month, year::INT AS year, month::INT AS month, if(origin = 'raw_trips', 'initial', 'incoming') AS origin,
    count(*) AS trips, sum(fare_amount)::DOUBLE AS revenue, sum(tip_amount)::DOUBLE AS tips
FROM delivered_facts
WHERE origin = 'incoming_trips' OR file_month NOT IN (SELECT file_month FROM incoming_trips)
GROUP BY ALL
