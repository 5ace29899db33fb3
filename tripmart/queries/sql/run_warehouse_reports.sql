SELECT report, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'revenue_by_month' AS report, count(*) AS row_count, sum(revenue) AS total FROM revenue_by_month
    UNION ALL SELECT 'top_zones_by_revenue', count(*), sum(total_revenue) FROM top_zones_by_revenue
    UNION ALL SELECT 'zone_rank_in_borough', count(*), sum(rank_in_borough) FROM zone_rank_in_borough
    UNION ALL SELECT 'cumulative_revenue', count(*), sum(cumulative_revenue) FROM cumulative_revenue
    UNION ALL SELECT 'month_over_month', count(*), sum(prev_month_revenue) FROM month_over_month
    UNION ALL SELECT 'tip_percentiles_top_zones', count(*), sum(avg_tip) FROM tip_percentiles_top_zones
    UNION ALL SELECT 'hour_rank_by_weekday', count(*), sum(avg_fare) FROM hour_rank_by_weekday
    UNION ALL SELECT 'distance_segments', count(*), sum(avg_fare) FROM distance_segments
    UNION ALL SELECT 'borough_by_year', count(*), sum(avg_duration) FROM borough_by_year
    UNION ALL SELECT 'fare_outliers', count(*), sum(z_score) FROM highest_fare_outliers
)
