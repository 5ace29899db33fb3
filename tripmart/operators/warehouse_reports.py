"""Analytical reports over stored (decimal) facts or facts conformed on read.

Measures are summed as integer hundredths, so results stay exact until they are rounded once to two decimal places,
half away from zero. Reports that only need additive measures also accept ``aggregate_totals`` output at any finer
grain instead of the facts, which lets several reports share one scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.literals import literal
from tripmart.functions.numeric import (
    from_hundredths,
    to_hundredths,
    percent_change,
    divide_hundredths,
)
from tripmart.functions.times import SPANISH_DAYS, YearRange, day_name
from tripmart.functions.trips import distance_band_name, distance_band_number
from tripmart.operators.lookups import join_lookup
from tripmart.operators.quantiles import describe
from tripmart.workspace import materialize

TIP_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

_ADDITIVE_AGGREGATES = {
    "trips": "count(*)",
    "tipped": "count(tip_amount)",
    "fare_sum": f"sum({to_hundredths('fare_amount')})",
    "tip_sum": f"sum({to_hundredths('tip_amount')})",
    "tip_pct_sum": f"sum({to_hundredths('tip_pct')})",
    "duration_sum": f"sum({to_hundredths('duration_min')})",
}
_YEAR = "int(year) AS year"
_MONTH = "int(month) AS month"
_REVENUE = "fare_sum / 100"
_AVG_FARE = divide_hundredths("fare_sum", "trips")
_AVG_TIP = divide_hundredths("tip_sum", "tipped")
_AVG_TIP_PCT = divide_hundredths("tip_pct_sum", "trips")
_AVG_DURATION = divide_hundredths("duration_sum", "trips")


def aggregate_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate facts or finer-grained totals into additive counts and sums (in hundredths) per group."""
    is_aggregated = set(_ADDITIVE_AGGREGATES) <= set(df.columns)
    agg_exprs = (
        f"sum({name}) AS {name}" if is_aggregated else f"{expr} AS {name}"
        for name, expr in _ADDITIVE_AGGREGATES.items()
    )
    return df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def revenue_by_month(facts_df: DataFrame) -> DataFrame:
    """Compute trip count, revenue and average fare, tip and duration per pickup month."""
    report_df = aggregate_totals(facts_df, "year", "month").selectExpr(
        _YEAR,
        _MONTH,
        "trips AS total_trips",
        f"{_REVENUE} AS revenue",
        f"{_AVG_FARE} AS avg_fare",
        f"{_AVG_TIP} AS avg_tip",
        f"{_AVG_DURATION} AS avg_duration_min",
    )
    return report_df.orderBy("year", "month")


def top_zones_by_revenue(
    facts_df: DataFrame, zones_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top pickup zones by revenue. Location IDs with the same zone name and borough are merged."""
    report_df = aggregate_totals(
        _aggregate_by_zone(facts_df, zones_df), "zone", "borough"
    ).selectExpr(
        "zone",
        "borough",
        "trips AS total_trips",
        f"{_REVENUE} AS total_revenue",
        f"{_AVG_FARE} AS avg_fare",
        f"{_AVG_TIP_PCT} AS avg_tip_pct",
    )
    return report_df.orderBy(
        F.desc("total_revenue"), F.asc_nulls_last("zone"), F.asc_nulls_last("borough")
    ).limit(limit)


def zone_rank_in_borough(facts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Rank pickup zones by revenue within each borough. Ties share a rank and leave a gap."""
    report_df = aggregate_totals(
        _aggregate_by_zone(facts_df, zones_df), "borough", "zone"
    ).selectExpr(
        "borough",
        "zone",
        f"{_REVENUE} AS revenue",
        "rank() OVER (PARTITION BY borough ORDER BY fare_sum DESC) AS rank_in_borough",
    )
    return report_df.orderBy(
        F.asc_nulls_last("borough"), "rank_in_borough", F.asc_nulls_last("zone")
    )


def cumulative_revenue(facts_df: DataFrame) -> DataFrame:
    """Compute monthly revenue with a year-to-date running total."""
    running_total_expr = (
        "sum(fare_sum) OVER (PARTITION BY year ORDER BY month) AS running"
    )
    monthly_df = aggregate_totals(facts_df, "year", "month").selectExpr(
        "*", running_total_expr
    )
    report_df = monthly_df.selectExpr(
        _YEAR,
        _MONTH,
        f"{_REVENUE} AS monthly_revenue",
        "running / 100 AS cumulative_revenue",
    )
    return report_df.orderBy("year", "month")


def month_over_month(facts_df: DataFrame) -> DataFrame:
    """Compare each month's revenue with the most recent prior month that has data."""
    monthly_df = aggregate_totals(facts_df, "year", "month").selectExpr(
        "*", "lag(fare_sum) OVER (ORDER BY year, month) AS base"
    )
    report_df = monthly_df.selectExpr(
        _YEAR,
        _MONTH,
        f"{_REVENUE} AS revenue",
        "base / 100 AS prev_month_revenue",
        f"{percent_change('fare_sum', 'base')} AS mom_pct_change",
    )
    return report_df.orderBy("year", "month")


def tip_percentiles_top_zones(
    facts_df: DataFrame, zones_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute exact tip percentiles and the average tip by zone name for the top pickup locations by revenue.

    A single scan aggregates by pickup location and tip amount, and feeds both the ranking and the percentiles.
    """
    tip_totals_df = aggregate_totals(
        facts_df.selectExpr("*", f"{to_hundredths('tip_amount')} AS value"),
        "pu_location_id",
        "value",
    )
    tip_totals_df = materialize(
        tip_totals_df.select("pu_location_id", "value", "trips", "fare_sum")
    )
    revenue_df = tip_totals_df.groupBy("pu_location_id").agg(
        F.expr("sum(fare_sum) AS fare_sum")
    )
    top_zones_df = revenue_df.orderBy(F.desc("fare_sum"), "pu_location_id").limit(limit)
    # The broadcast side has at most `limit` rows.
    top_zone_tips_df = tip_totals_df.join(
        F.broadcast(top_zones_df), "pu_location_id", "left_semi"
    )
    enriched_df = join_lookup(
        top_zone_tips_df, "pu_location_id", zones_df, "inner", zone="zone"
    ).withColumnRenamed("trips", "count")
    report_df = describe(enriched_df, ["zone"], TIP_PERCENTILES).selectExpr(
        "zone",
        *(f"{from_hundredths(name)} AS {name}" for name in TIP_PERCENTILES),
        f"{divide_hundredths('sum', 'value_count')} AS avg_tip",
    )
    return report_df.orderBy(F.desc("p50"), F.asc_nulls_last("zone"))


def hour_rank_by_weekday(facts_df: DataFrame) -> DataFrame:
    """Rank the hours within each weekday by rounded average fare."""
    hourly_df = aggregate_totals(facts_df, "day_of_week", "hour").selectExpr(
        "*", f"{_AVG_FARE} AS avg_fare"
    )
    ranked_df = hourly_df.selectExpr(
        "*",
        "rank() OVER (PARTITION BY day_of_week ORDER BY avg_fare DESC) AS rank_by_fare",
    )
    return ranked_df.orderBy("day_of_week", "rank_by_fare", "hour").selectExpr(
        f"{day_name('int(day_of_week)', SPANISH_DAYS)} AS dia",
        "int(hour) AS hour",
        "trips",
        "avg_fare",
        f"{_AVG_TIP} AS avg_tip",
        "rank_by_fare",
    )


def distance_segments(facts_df: DataFrame) -> DataFrame:
    """Bin trips by stored distance and compute the count and averages per band, shortest first."""
    band_totals_df = aggregate_totals(
        facts_df.selectExpr("*", f"{distance_band_number()} AS band"), "band"
    )
    return band_totals_df.orderBy("band").selectExpr(
        f"{distance_band_name('band')} AS segmento",
        "trips AS total_trips",
        f"{_AVG_FARE} AS avg_fare",
        f"{_AVG_TIP} AS avg_tip",
        f"{_AVG_TIP_PCT} AS avg_tip_pct",
        f"{_AVG_DURATION} AS avg_duration_min",
    )


def borough_by_year(facts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute trip count, revenue, average tip percentage and average duration per pickup borough and year."""
    report_df = aggregate_totals(
        _aggregate_by_zone(facts_df, zones_df, "year"), "borough", "year"
    ).selectExpr(
        "borough",
        _YEAR,
        "trips",
        f"{_REVENUE} AS revenue",
        f"{_AVG_TIP_PCT} AS avg_tip_pct",
        f"{_AVG_DURATION} AS avg_duration",
    )
    return report_df.orderBy(F.asc_nulls_last("borough"), "year")


def borough_year_over_year(facts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compare each pickup borough's monthly revenue with the same month of the previous calendar year."""
    prev_year_window = "PARTITION BY borough, month ORDER BY int(year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    monthly_df = aggregate_totals(
        _aggregate_by_zone(facts_df, zones_df, "year", "month"),
        "borough",
        "year",
        "month",
    )
    return monthly_df.selectExpr(
        "*", f"sum(fare_sum) OVER ({prev_year_window}) AS base"
    ).selectExpr(
        "borough",
        _YEAR,
        _MONTH,
        f"{_REVENUE} AS revenue",
        "base / 100 AS prev_year_revenue",
        f"{percent_change('fare_sum', 'base')} AS yoy_pct_change",
    )


def dashboard_totals(facts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute summary metrics as a cube over year, pickup borough and payment type.

    The cube runs on per-zone totals, not facts. The ``by_`` flags distinguish a subtotal from a null borough.
    """
    zone_totals_df = _aggregate_by_zone(
        facts_df, zones_df, "year", "payment_type_id", how="left"
    )
    cube_df = zone_totals_df.cube("year", "borough", "payment_type_id").agg(
        F.expr("grouping(year) = 0 AS by_year"),
        F.expr("grouping(borough) = 0 AS by_borough"),
        F.expr("grouping(payment_type_id) = 0 AS by_payment"),
        *(F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_AGGREGATES),
    )
    return cube_df.selectExpr(
        "by_year",
        "by_borough",
        "by_payment",
        _YEAR,
        "borough",
        "int(payment_type_id) AS payment_type_id",
        "trips",
        f"{_REVENUE} AS revenue",
        f"{_AVG_FARE} AS avg_fare",
        f"{_AVG_TIP} AS avg_tip",
    )


def monthly_borough_revenue(facts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute trip count, revenue and total tips per month and pickup borough."""
    borough_totals_df = aggregate_totals(
        _aggregate_by_zone(facts_df, zones_df, "year", "month", how="left"),
        "year",
        "month",
        "borough",
    )
    return borough_totals_df.selectExpr(
        _YEAR,
        _MONTH,
        "borough",
        "trips",
        f"{_REVENUE} AS revenue",
        "tip_sum / 100 AS tips",
    )


def approx_tip_percentiles(facts_df: DataFrame) -> DataFrame:
    """Compute tip percentiles per pickup location and year, rounded to the nearest cent.

    Facts are pre-aggregated by tip, so the percentiles read one row per distinct amount regardless of trip volume.
    """
    quantiles_sql = ", ".join(map(literal, TIP_PERCENTILES.values()))
    tip_counts_df = facts_df.groupBy(
        "pu_location_id", "year", F.expr(f"{to_hundredths('tip_amount')} AS cents")
    ).count()
    percentiles_df = tip_counts_df.groupBy("pu_location_id", "year").agg(
        F.expr("sum(count) AS trips"),
        F.expr(f"percentile(cents, array({quantiles_sql}), count) AS estimates"),
    )
    percentile_exprs = (
        f"{from_hundredths(f'estimates[{index}]')} AS {name}"
        for index, name in enumerate(TIP_PERCENTILES)
    )
    return percentiles_df.selectExpr(
        "int(pu_location_id) AS pu_location_id", _YEAR, "trips", *percentile_exprs
    )


def estimate_monthly_revenue(
    sample_df: DataFrame, fraction: float, years: YearRange
) -> DataFrame:
    """Extrapolate trip count and revenue from a uniform sample of facts for every month in ``years``."""
    years_df = sample_df.sparkSession.range(years[0], years[1] + 1, numPartitions=1)
    months_df = years_df.selectExpr(
        "int(id) AS year", "explode(sequence(1, 12)) AS month"
    )
    return months_df.join(
        aggregate_totals(sample_df, "year", "month"), ["year", "month"], "left"
    ).selectExpr(
        "year",
        "month",
        f"bigint(rint(nvl(trips, 0) / {literal(fraction)})) AS est_trips",
        f"nvl({_REVENUE}, 0) / {literal(fraction)} AS est_revenue",
    )


def _aggregate_by_zone(
    facts_df: DataFrame, zones_df: DataFrame, *group_cols: str, how: str = "inner"
) -> DataFrame:
    """Aggregate by pickup location before joining the zone lookup, so high-volume zones do not skew the join."""
    return join_lookup(
        aggregate_totals(facts_df, "pu_location_id", *group_cols),
        "pu_location_id",
        zones_df,
        how,
        zone="zone",
        borough="borough",
    )
