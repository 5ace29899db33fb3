SELECT file_month, column_name, if(column_name IS NULL, 'no_disponible', 'descargado') AS status,
    * EXCLUDE (file_month, column_name)
FROM (SELECT printf('%d-%02d', 2022 + range // 12, 1 + range % 12) AS file_month FROM range(36))
LEFT JOIN (
    SELECT file_month, column_name, count(*) AS row_count,
        count(*) OVER (PARTITION BY file_month)::INT AS column_count,
        round_even((count(*) - count(cell)) / count(*) * 100 * 100, 0) / 100 AS null_pct,
        avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min, quantile_cont(price, 0.25) AS p25,
        quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, max(price) AS max,
        least(count(*), 10000) AS sample_rows, is_price AS has_mxn
    FROM latest_cells
    GROUP BY file_month, column_name, is_price
) USING (file_month)
