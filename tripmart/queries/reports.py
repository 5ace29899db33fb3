"""Analytical reports on the fact data. When run individually, each builds conformed facts from the raw trips."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import IntegrityError
from tripmart.operators import outliers, warehouse_reports
from tripmart.operators.currency import monthly_revenue_in_pesos
from tripmart.plans.update import monthly_update
from tripmart.plans.warehouse import StarSchema, write_reports
from tripmart.queries.inputs import read_conformed_facts, read_current_quote
from tripmart.sources.catalogues import read_dimensions, read_zones
from tripmart.sources.exchange_rates import extract_peso_rates, read_snapshots
from tripmart.sources.files import write_and_read_parquet
from tripmart.sources.tables import open_delivery, scan_trips
from tripmart.workspace import map_concurrently, materialize, make_unique_path

log = logging.getLogger(__name__)

# The column summed for each report's control total, a quick check for changes to the stored report.
CONTROL_COLUMNS = {
    "revenue_by_month": "revenue",
    "top_zones_by_revenue": "total_revenue",
    "zone_rank_in_borough": "rank_in_borough",
    "cumulative_revenue": "cumulative_revenue",
    "month_over_month": "prev_month_revenue",
    "tip_percentiles_top_zones": "avg_tip",
    "hour_rank_by_weekday": "avg_fare",
    "distance_segments": "avg_fare",
    "borough_by_year": "avg_duration",
    "fare_outliers": "z_score",
}


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and zone tables and all ten reports, and return each report's row count and control total."""
    output_dir = make_unique_path(spark, "reports")
    star_schema = StarSchema(spark, f"{output_dir}/warehouse")
    star_schema.store_dimensions({"dim_zone": read_zones(spark, data_dir)})
    star_schema.fact_table.rebuild(scan_trips(spark, data_dir))
    write_reports(star_schema, f"{output_dir}/reports")
    return _compute_control_totals(spark, f"{output_dir}/reports")


def run_monthly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and its reports, load the incoming trips, and compare each report before and after."""
    output_dir = make_unique_path(spark, "monthly-update")
    star_schema = StarSchema(spark, f"{output_dir}/warehouse")
    star_schema.store_dimensions(read_dimensions(spark, data_dir))
    star_schema.fact_table.rebuild(scan_trips(spark, data_dir))
    write_reports(star_schema, f"{output_dir}/reports")
    before = materialize(
        _compute_control_totals(spark, f"{output_dir}/reports").toDF(
            "report", "rows_before", "total_before"
        )
    )
    try:
        monthly_update(
            spark,
            open_delivery(spark, data_dir),
            read_current_quote(spark, data_dir),
            star_schema,
            output_dir,
        )
    except IntegrityError as error:
        log.warning("%s", error)
    after = _compute_control_totals(spark, f"{output_dir}/reports").toDF(
        "report", "rows_after", "total_after"
    )
    return before.join(after, "report")


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue and average fare, tip and duration per month."""
    return warehouse_reports.revenue_by_month(read_conformed_facts(spark, data_dir))


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    return warehouse_reports.top_zones_by_revenue(
        read_conformed_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by revenue within each borough."""
    return warehouse_reports.zone_rank_in_borough(
        read_conformed_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a running total for each year."""
    return warehouse_reports.cumulative_revenue(read_conformed_facts(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's revenue and its change from the previous reported month."""
    return warehouse_reports.month_over_month(read_conformed_facts(spark, data_dir))


def tip_percentiles_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tip percentiles for the top ten pickup zones by revenue."""
    return warehouse_reports.tip_percentiles_top_zones(
        read_conformed_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def hour_rank_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours by average fare within each day of the week."""
    return warehouse_reports.hour_rank_by_weekday(read_conformed_facts(spark, data_dir))


def distance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and averages for five distance buckets."""
    return warehouse_reports.distance_segments(read_conformed_facts(spark, data_dir))


def borough_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue and averages per pickup borough and year."""
    return warehouse_reports.borough_by_year(
        read_conformed_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty highest fares more than three standard deviations from the mean.

    The fact table is not loaded here, so ``trip_id`` is generated in scan order: unique, but not consecutive.
    """
    facts = read_conformed_facts(spark, data_dir).withColumn(
        "trip_id", F.monotonically_increasing_id() + 1
    )
    return outliers.top_fare_outliers(facts)


def iterative_fare_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove fare outliers iteratively until none remain, since extreme outliers mask smaller ones."""
    return outliers.trim_fares(read_conformed_facts(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of key metrics by year, borough and payment type, including all subtotals."""
    totals = warehouse_reports.dashboard_totals(
        read_conformed_facts(spark, data_dir), read_zones(spark, data_dir)
    )
    return write_and_read_parquet(totals, make_unique_path(spark, "dashboard-totals"))


def borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's monthly revenue with the same month of the previous year."""
    return warehouse_reports.borough_year_over_year(
        read_conformed_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def monthly_revenue_mxn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in pesos, converting each trip at the latest exchange rate as of its pickup."""
    return monthly_revenue_in_pesos(
        read_conformed_facts(spark, data_dir),
        extract_peso_rates(read_snapshots(spark, data_dir)),
    )


def approx_tip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tip percentiles per pickup zone and year."""
    return warehouse_reports.approx_tip_percentiles(
        read_conformed_facts(spark, data_dir)
    )


def _compute_control_totals(spark: SparkSession, reports_dir: str) -> DataFrame:
    def summarize_report(name: str) -> DataFrame:
        total_expr = (
            f"round(nvl(sum(double({CONTROL_COLUMNS[name]})), 0), 2) AS control_total"
        )
        report = spark.read.parquet(f"{reports_dir}/{name}")
        return report.selectExpr(
            f"'{name}' AS report", "count(*) AS row_count", total_expr
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, CONTROL_COLUMNS, summarize_report)
    )
