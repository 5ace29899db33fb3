"""Queries for trip cleaning, enrichment and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import audits, cleaning
from tripmart.operators.derived import add_derived_columns
from tripmart.operators.lookups import enrich_trips
from tripmart.plans.cleaning import export_clean_trips, quarantine, read_clean_trips
from tripmart.queries.inputs import clean_of
from tripmart.schemas import DELIVERY_TYPES, DROPOFF, PICKUP, TRIP_COLUMNS
from tripmart.sources.catalogues import (
    read_codes,
    read_dimensions,
    read_zones,
    split_zone_lines,
)
from tripmart.sources.tables import read_delivery, read_table, read_trips, scan_trips
from tripmart.workspace import make_unique_path

_IDENTIFYING_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "fare_amount",
)


def clean_trips_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean trips to CSV and read them back."""
    output_dir = make_unique_path(spark, "export")
    export_clean_trips(scan_trips(spark, data_dir), output_dir)
    return read_clean_trips(spark, output_dir).drop("file_month", "store_and_fwd_flag")


def derive_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, duration, ratios and distance band for each raw trip."""
    calendar_cols = ("hour", "dayofweek", "day_name", "month_year")
    measure_cols = ("duration_min", "tip_pct", "price_per_mile", "distance_band")
    trips_df = add_derived_columns(read_trips(spark, data_dir))
    return trips_df.selectExpr(
        PICKUP,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        *calendar_cols,
        *measure_cols
    )


def enrich_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw trips with pickup zone, dropoff zone and payment type names."""
    trips_df = read_trips(spark, data_dir).select(
        PICKUP, "pulocationid", "dolocationid", "payment_type", "fare_amount"
    )
    return enrich_trips(
        trips_df,
        read_zones(spark, data_dir),
        read_codes(spark, data_dir, "payment_codes"),
    )


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained after cleaning and key validation, per file and overall."""
    return cleaning.compute_retention(scan_trips(spark, data_dir))


def cleaning_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each cleaning rule, and the rows that fail only that rule."""
    return cleaning.count_rule_failures(scan_trips(spark, data_dir))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected trips separately, and return the rejected trips with the validated columns."""
    rejected_df = quarantine(
        read_trips(spark, data_dir), make_unique_path(spark, "quarantine")
    )["rejected"]
    return _drop_unrelated_trip_columns(
        rejected_df,
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "payment_type",
        "tip_amount",
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in clean trips that have no matching dimension row."""
    return audits.foreign_key_violations(
        clean_of(spark, data_dir), read_dimensions(spark, data_dir)
    )


def key_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft zone lookup lines that violate the zone dimension's constraints, with the reason."""
    return audits.zone_catalogue_violations(
        split_zone_lines(read_table(spark, data_dir, "zone_csv_lines"))
    )


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting months in each source file that differ from the file's month."""
    return audits.out_of_month_trips(read_trips(spark, data_dir))


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips. Cleaning does not deduplicate them, so they overstate revenue."""
    return _drop_unrelated_trip_columns(
        audits.repeated_trips(read_trips(spark, data_dir)), "total_amount"
    )


def reissued_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed by reissued files in the incoming batch, with their revenue impact."""
    common_cols = [name for name in TRIP_COLUMNS if name in DELIVERY_TYPES]
    changes_df = audits.reissue_changes(
        read_trips(spark, data_dir), read_delivery(spark, data_dir), common_cols
    )
    return _drop_unrelated_trip_columns(changes_df, "tip_amount", "total_amount")


def _drop_unrelated_trip_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.drop(
        *(
            name
            for name in TRIP_COLUMNS
            if name not in (*_IDENTIFYING_COLUMNS, *columns)
        )
    )
