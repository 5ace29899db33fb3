SELECT rule, count(broken) AS failed_rows, count(*) FILTER (broken = 1) AS sole_failures,
    100 * failed_rows / (SELECT nullif(count(*), 0) FROM raw_trips) AS failed_pct
FROM (SELECT unnest(['fare', 'passengers', 'distance', 'duration', 'year', 'required',
                     'pickup_zone', 'dropoff_zone', 'rate_code', 'payment', 'vendor']) AS rule)
LEFT JOIN (SELECT unnest(faults) AS rule, len(faults) AS broken FROM uncleaned_trips) USING (rule)
GROUP BY rule
