SELECT grouping(year) = 0 AS by_year, grouping(borough) = 0 AS by_borough, grouping(payment_type_id) = 0 AS by_payment,
    year, borough, payment_type_id, count(*) AS trips, sum(fare) / 100 AS revenue,
    (2 * sum(fare) + count(*)) // (2 * count(*)) / 100 AS avg_fare,
    sign(sum(tip)) * ((2 * abs(sum(tip)) + count(tip)) // (2 * count(tip))) / 100 AS avg_tip
FROM fact_hundredths
GROUP BY CUBE (year, borough, payment_type_id)
HAVING count(*) > 0
