"""Queries for exact and approximate profiling of raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import profiling
from tripmart.sources.tables import read_trips


def profile_file_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape and per-column null rates of each monthly file."""
    return profiling.compute_null_rates(read_trips(spark, data_dir))


def profile_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per price column and file."""
    return profiling.compute_price_statistics(read_trips(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness, exact cardinality and range of each trip column."""
    return profiling.compute_column_profile(read_trips(spark, data_dir))


def column_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each numeric column to reveal unexpected codes and skew."""
    return profiling.compute_value_distribution(read_trips(spark, data_dir))


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key data quality metrics: negative fares, trips without passengers, and the fare range."""
    return profiling.compute_quality_metrics(read_trips(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each price column, per file and overall."""
    return profiling.approx_price_quartiles(read_trips(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each trip column, per source file year."""
    return profiling.approx_distinct_counts(read_trips(spark, data_dir))
