SELECT file_month[:4]::INT AS year, file_month[6:]::INT AS month,
    tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, usd_mxn_rate,
    round_even(COLUMNS('^(.*_amount|.*_surcharge|extra|mta_tax|airport_fee)$') * usd_mxn_rate * 10000,
        0) / 10000 AS "\1_mxn"
FROM (SELECT *, (FROM current_rate) AS usd_mxn_rate FROM uncleaned_trips)
