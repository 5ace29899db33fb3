"""Queries for ingesting monthly files, CSV extracts, lookup tables and exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.times import YearRange, list_month_labels
from tripmart.operators.cleaning import DEFAULT_RULES
from tripmart.operators.currency import with_peso_prices
from tripmart.operators.facts import rename_to_warehouse_columns
from tripmart.operators.profiling import build_file_inventory
from tripmart.plans.extract_reports import combine_extracts
from tripmart.plans.ingest import (
    IngestOutput,
    IngestRun,
    from_inventory,
    summarize_outcome,
)
from tripmart.plans.manifest import summarize_manifest
from tripmart.queries.inputs import read_current_quote
from tripmart.schemas import PICKUP, PRICE_COLUMNS
from tripmart.sources import csv_extracts, exchange_rates
from tripmart.sources.catalogues import parse_zone_lines
from tripmart.sources.files import write_and_read_parquet
from tripmart.sources.landing import LandingFolder, write_monthly_files
from tripmart.sources.layouts import scan_by_schema, union_sources
from tripmart.sources.tables import (
    open_table,
    read_extract_lines,
    read_table,
    read_trips,
    scan_trips,
    table_path,
)
from tripmart.workspace import make_unique_path

_DELIVERY_TABLES = ("raw_trips", "incoming_trips")


def ingest_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files listed in ``landing_files`` and return the outcome for each expected month."""
    return summarize_outcome(_build_ingest_run(spark, data_dir).execute())


def ingest_with_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each month's latest file with its source schema, and report the columns and any missing months."""
    initial_source, incoming_source = (
        open_table(spark, table_path(data_dir, name)) for name in _DELIVERY_TABLES
    )
    output = IngestOutput(spark, make_unique_path(spark, "ingest"))
    IngestRun(
        initial_source.updated_by(incoming_source),
        output,
        read_current_quote(spark, data_dir),
        list_month_labels(DEFAULT_RULES.years),
    ).execute()
    return output.column_report()


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile newly listed files, write the run's JSON manifest, and summarize the written manifest."""
    run = _build_ingest_run(spark, data_dir)
    run.profile_new_files()
    return summarize_manifest(run.write_manifest())


def scan_monthly_files(
    spark: SparkSession, data_dir: str, years: YearRange = (2023, 2024)
) -> DataFrame:
    """Write the trips to per-year directories, then read only the selected years and return a file inventory."""
    landing_dir = make_unique_path(spark, "monthly-files")
    write_monthly_files(scan_trips(spark, data_dir), landing_dir)
    return build_file_inventory(LandingFolder(spark, landing_dir, years).read_all())


def union_drifted_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial and incoming batches using the warehouse column names, keeping all rows."""
    sources = {
        name: scan_by_schema(spark, table_path(data_dir, name))
        for name in _DELIVERY_TABLES
    }
    return rename_to_warehouse_columns(union_sources(sources))


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the CSV extracts into one typed table, quarantining malformed lines."""
    output_dir = make_unique_path(spark, "extracts")
    return write_and_read_parquet(
        combine_extracts(read_extract_lines(spark, data_dir), output_dir),
        f"{output_dir}/trips",
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV lines that cannot be parsed as trips, with the reason, for reporting upstream."""
    return csv_extracts.parse_extracts(read_extract_lines(spark, data_dir))[1]


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all CSV extracts and count the values matching each type."""
    return csv_extracts.infer_types(read_extract_lines(spark, data_dir))


def scan_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the draft zone lookup CSV, dropping malformed lines."""
    return parse_zone_lines(read_table(spark, data_dir, "zone_csv_lines"))


def fx_rate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the MXN rate from each saved API response, using the fallback rate for invalid responses."""
    return exchange_rates.extract_peso_rates_with_fallback(
        exchange_rates.read_snapshots(spark, data_dir)
    )


def fx_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one exchange rate per saved API response and currency."""
    return exchange_rates.extract_all_rates(
        exchange_rates.read_snapshots(spark, data_dir)
    )


def convert_prices_mxn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trip's nine price columns to MXN at the current exchange rate."""
    converted_df = with_peso_prices(
        read_trips(spark, data_dir), read_current_quote(spark, data_dir).rate
    )
    base_cols = (
        "year",
        "month",
        PICKUP,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "usd_mxn_rate",
    )
    return converted_df.selectExpr(
        *base_cols, *(f"{name}_mxn" for name in PRICE_COLUMNS)
    )


def _build_ingest_run(spark: SparkSession, data_dir: str) -> IngestRun:
    landing, progress = from_inventory(spark, data_dir)
    output = IngestOutput(spark, make_unique_path(spark, "ingest"))
    return IngestRun(
        landing,
        output,
        read_current_quote(spark, data_dir),
        list_month_labels(DEFAULT_RULES.years),
        progress,
    )
