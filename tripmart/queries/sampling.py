"""Reproducible samples and sample-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import exploration
from tripmart.operators.cleaning import DEFAULT_RULES
from tripmart.operators.derived import add_derived_columns
from tripmart.operators.facts import build_facts
from tripmart.operators.sampling import SEED, SamplingConfig, sample_fraction
from tripmart.operators.warehouse_reports import estimate_monthly_revenue
from tripmart.plans.extract_reports import refresh_reports
from tripmart.plans.samples import MonthlySamples
from tripmart.queries.inputs import read_current_quote
from tripmart.schemas import DROPOFF, PICKUP, PRICE_COLUMNS
from tripmart.sources.catalogues import read_codes, read_zones
from tripmart.sources.tables import read_trips, scan_trips
from tripmart.workspace import make_unique_path

EXPLORATION_FRACTION = 0.25

_TIME_AND_LOCATION_COLUMNS = (PICKUP, DROPOFF, "pulocationid", "dolocationid")


def monthly_samples_mxn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV sample of up to 10,000 trips per file, with peso prices, and return the stored rows."""
    samples = _write_monthly_samples(spark, data_dir)
    price_columns = (*PRICE_COLUMNS, *(f"{name}_mxn" for name in PRICE_COLUMNS))
    return samples.read().selectExpr(
        "year",
        "month",
        *_TIME_AND_LOCATION_COLUMNS,
        *price_columns,
        "usd_mxn_rate",
        "sampled_at",
    )


def report_on_monthly_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly CSV samples, then aggregate them by location, hour and payment type."""
    trips = _write_monthly_samples(spark, data_dir).read()
    zones = read_zones(spark, data_dir)
    payment_codes = read_codes(spark, data_dir, "payment_codes")
    return refresh_reports(
        trips, zones, payment_codes, make_unique_path(spark, "sample-reports")
    )


def sample_fraction_per_file(
    spark: SparkSession, data_dir: str, fraction: float = EXPLORATION_FRACTION
) -> DataFrame:
    """Sample an exact fraction of each file's rows, for exploration in tools that cannot load the full dataset."""
    columns = (
        "vendorid",
        *_TIME_AND_LOCATION_COLUMNS,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    trips = read_trips(spark, data_dir).selectExpr("file_month", *columns)
    sample = sample_fraction(
        trips, fraction, SamplingConfig("exploration", per_file=True)
    )
    return add_derived_columns(sample.rows, "source_year").selectExpr(
        "file_month", "source_year", *columns
    )


def sample_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200,000 rows with no missing values in the correlation columns, and add the population size."""
    trips = read_trips(spark, data_dir).selectExpr(
        "file_month", PICKUP, *exploration.CORRELATION_COLUMNS
    )
    sample = exploration.sample_complete_rows(trips)
    return sample.rows.selectExpr(
        "*", f"{sum(sample.populations.values())}L AS population_rows"
    )


def sampled_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix on a sample of complete rows. ``row_count`` is the sample size."""
    return exploration.correlations(sample_complete_rows(spark, data_dir))


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, fraction: float = EXPLORATION_FRACTION
) -> DataFrame:
    """Estimate monthly trip counts and revenue from a sample. An approximate sample size avoids a shuffle."""
    sampled_facts = build_facts(
        scan_trips(spark, data_dir).sample(fraction=fraction, seed=SEED)
    )
    return estimate_monthly_revenue(sampled_facts, fraction, DEFAULT_RULES.years)


def _write_monthly_samples(spark: SparkSession, data_dir: str) -> MonthlySamples:
    samples = MonthlySamples(spark, make_unique_path(spark, "samples"))
    samples.write(read_trips(spark, data_dir), read_current_quote(spark, data_dir).rate)
    return samples
