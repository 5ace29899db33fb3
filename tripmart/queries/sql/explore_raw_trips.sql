SELECT 'histogram' AS figure, column_name AS series, bin::VARCHAR AS label, trips::DOUBLE AS value FROM value_histograms
UNION ALL SELECT 'median', column_name, 'all', median FROM value_medians
UNION ALL SELECT 'heatmap', dayofweek::VARCHAR, hour::VARCHAR, trips FROM weekday_hour_counts
UNION ALL SELECT 'trend', year::VARCHAR, month_year, revenue_millions FROM monthly_revenue_trend
UNION ALL SELECT 'top_zones', zone, pulocationid::VARCHAR, revenue FROM top_pickup_zones
UNION ALL SELECT 'correlation', column_a, column_b, correlation FROM correlation_matrix
