SELECT year::INT AS year, month::INT AS month, count(*) AS trips, count(*) - count(rate) AS fallback_trips,
    sum(fare_amount)::DOUBLE AS revenue_usd, sum(fare_amount::DOUBLE * coalesce(rate, 17.5)) AS revenue_mxn
FROM facts
ASOF LEFT JOIN (
    SELECT fetched_at, arg_max(peso_rate, fetch_id) AS rate FROM rate_answers WHERE peso_rate IS NOT NULL GROUP BY ALL
) ON pickup_datetime >= fetched_at
GROUP BY ALL
ORDER BY year, month
