SELECT year, month, borough, count(*) AS trips, sum(fare) / 100 AS revenue, sum(tip) / 100 AS tips
FROM fact_hundredths
GROUP BY year, month, borough
