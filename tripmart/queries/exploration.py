"""Queries that produce chart data for exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import exploration
from tripmart.plans.exploration import chart_points, explore
from tripmart.sources.catalogues import read_zones, read_zones_if_exists
from tripmart.sources.tables import read_trips, scan_trips
from tripmart.workspace import make_unique_path


def explore_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for all six charts and return it as a single table of chart points."""
    zones_df = read_zones_if_exists(spark, data_dir)
    return chart_points(
        explore(
            read_trips(spark, data_dir), zones_df, make_unique_path(spark, "figures")
        )
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80-bin histograms of fare, tip and distance, clipping outliers into the first and last bins."""
    return exploration.histograms(read_trips(spark, data_dir))


def value_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median fare, tip and distance."""
    return exploration.medians(read_trips(spark, data_dir))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pickup counts by weekday and hour."""
    return exploration.demand_grid(scan_trips(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from in-range fares per pickup month, with one series per year."""
    return exploration.revenue_trend(scan_trips(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 named pickup locations by revenue from in-range fares."""
    return exploration.top_pickup_zones(
        scan_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of nine numeric columns, excluding rows with missing values."""
    return exploration.correlations(read_trips(spark, data_dir))
