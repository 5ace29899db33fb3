SELECT file_month, column_name, count(number) AS value_count, avg(number) AS mean, stddev_samp(number) AS std,
    min(number) AS min, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75, max(number) AS max
FROM trip_cells
WHERE regexp_full_match(column_name, '.*_amount|.*_surcharge|extra|mta_tax|airport_fee')
GROUP BY ALL
