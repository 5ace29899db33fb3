"""Readers for the input directory, which has one Parquet file or directory per table, named ``<table>.parquet``.

Monthly files under ``raw/<year>/`` may be supplied instead of the ``raw_trips`` table, and CSV files under
``extracts/`` instead of ``trip_csv_lines``.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.literals import is_in
from tripmart.functions.times import YearRange, list_month_labels
from tripmart.schemas import DIMENSION_TYPES, RAW_TRIP_TYPES, to_ddl
from tripmart.sources import folders
from tripmart.sources.csv_extracts import read_lines
from tripmart.sources.landing import (
    LandedTable,
    Landing,
    LandingFolder,
    build_table_scan,
)
from tripmart.sources.layouts import nan_to_null, scan_by_schema, union_conformed

MONTHLY_FILES_DIR = "raw"
CSV_EXTRACTS_DIR = "extracts"

TABLE_TYPES = {
    "raw_trips": RAW_TRIP_TYPES,
    "trip_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "zone_csv_lines": {"line_no": "bigint", "line_text": "string"},
    "landing_files": {
        "file_month": "string",
        "file_path": "string",
        "taken_before": "boolean",
        "has_sample": "boolean",
        "damaged": "boolean",
    },
    "fx_snapshots": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "vendor_codes": DIMENSION_TYPES["dim_vendor"],
    "payment_codes": DIMENSION_TYPES["dim_payment"],
    "rate_codes": DIMENSION_TYPES["dim_ratecode"],
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{data_dir}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the input directory contains any data files for the table."""
    return folders.has_data(spark, table_path(data_dir, table_name))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(data_dir, table_name)
    if not folders.has_data(spark, path):
        raise FileNotFoundError(f"There are no input files at {path}.")
    return spark.read.schema(to_ddl(TABLE_TYPES[table_name])).parquet(path)


def scan_trips(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Read raw trips, optionally filtered by file year. Missing numeric values may still be NaN.

    The cleaning rules handle NaN themselves, and leaving the columns untransformed allows predicate pushdown.
    """
    if _uses_landing_folder(spark, data_dir):
        return (
            LandingFolder(spark, f"{data_dir}/{MONTHLY_FILES_DIR}", years)
            .read_all()
            .selectExpr(*RAW_TRIP_TYPES)
        )
    trips_df = read_table(spark, data_dir, "raw_trips")
    return (
        trips_df.filter(is_in("file_month", list_month_labels(years)))
        if years
        else trips_df
    )


def read_trips(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Read raw trips with NaN replaced by null, as the profiles and reports expect."""
    return nan_to_null(scan_trips(spark, data_dir, years))


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental delivery ``incoming_trips``, conforming each file to the schema of ``read_trips``."""
    return union_conformed(
        scan_by_schema(spark, table_path(data_dir, "incoming_trips"))
    )


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV extracts as raw lines with line numbers."""
    extracts_dir = f"{data_dir}/{CSV_EXTRACTS_DIR}"
    if folders.is_folder(spark, extracts_dir) and not has_table(
        spark, data_dir, "trip_csv_lines"
    ):
        return read_lines(spark, extracts_dir)
    return read_table(spark, data_dir, "trip_csv_lines")


def open_landing(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> Landing:
    """Open the raw monthly files as a landing source for ingestion, optionally filtered by year."""
    if _uses_landing_folder(spark, data_dir):
        return LandingFolder(spark, f"{data_dir}/{MONTHLY_FILES_DIR}", years)
    return open_table(spark, table_path(data_dir, "raw_trips"), years)


def open_delivery(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> Landing:
    """Open an incremental delivery as a landing source: ``incoming_trips`` if present, otherwise the raw trips."""
    if has_table(spark, data_dir, "incoming_trips"):
        return open_table(spark, table_path(data_dir, "incoming_trips"), years)
    return open_landing(spark, data_dir, years)


def open_table(
    spark: SparkSession, path: str, years: YearRange | None = None
) -> LandedTable:
    """Open a table of consolidated monthly files, optionally filtered by year, preserving each file's schema."""
    scans = [
        build_table_scan(df, path, list_file_months(df))
        for df in scan_by_schema(spark, path)
    ]
    months = {
        month
        for scan in scans
        for month in scan.months
        if not years or month in list_month_labels(years)
    }
    return LandedTable(scans, dict.fromkeys(sorted(months), path))


def list_file_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``file_month`` values. Months have low cardinality, so collecting them is safe."""
    return sorted(
        row.file_month for row in df.select("file_month").distinct().collect()
    )


def _uses_landing_folder(spark: SparkSession, data_dir: str) -> bool:
    return folders.is_folder(
        spark, f"{data_dir}/{MONTHLY_FILES_DIR}"
    ) and not has_table(spark, data_dir, "raw_trips")
