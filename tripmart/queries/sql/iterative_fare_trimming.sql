SELECT round_no, count(fare) AS trips, avg(fare) AS mean_fare, stddev_samp(fare) AS std_fare,
    coalesce(count(fare) - lead(count(fare)) OVER (ORDER BY round_no), 0) AS removed
FROM (FROM remaining_fares UNION ALL SELECT 1, NULL)
GROUP BY round_no
