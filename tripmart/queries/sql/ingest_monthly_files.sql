SELECT file_month, status,
    if(status = 'descargado', coalesce(total, 0), NULL) AS row_count,
    if(status = 'descargado', coalesce(missing, 0), NULL) AS null_totals,
    if(status = 'descargado' OR (taken_before AND NOT has_sample AND NOT damaged),
       least(coalesce(total, 0), 10000), NULL) AS sample_rows,
    if(sample_rows IS NULL, NULL, (FROM current_rate)) AS usd_mxn_rate
FROM (
    SELECT *, CASE
        WHEN file_path IS NULL THEN 'no_disponible' WHEN taken_before THEN 'ya_existe'
        WHEN damaged THEN 'fallido' ELSE 'descargado'
    END AS status
    FROM (SELECT printf('%d-%02d', 2022 + range // 12, 1 + range % 12) AS file_month FROM range(36))
    LEFT JOIN landing_files USING (file_month)
)
LEFT JOIN (
    SELECT file_month, count(*) AS total, count(*) - count(total_amount) AS missing FROM uncleaned_trips GROUP BY ALL
) USING (file_month)
