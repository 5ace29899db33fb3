WITH months AS (
    SELECT borough, year, month, sum(fare) AS cents FROM fact_hundredths WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT this.borough, this.year, this.month, this.cents / 100 AS revenue, base.cents / 100 AS prev_year_revenue,
    sign(this.cents - base.cents)
        * ((20000 * abs(this.cents - base.cents) + base.cents) // nullif(2 * base.cents, 0)) / 100 AS yoy_pct_change
FROM months AS this
LEFT JOIN months AS base ON base.borough IS NOT DISTINCT
FROM this.borough AND base.year = this.year - 1 AND base.month = this.month
