"""Read the zone, vendor, payment and rate-code lookup tables as warehouse dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.text import split_csv_line, parse_value
from tripmart.sources import folders
from tripmart.sources.csv_extracts import read_lines
from tripmart.sources.files import create_small_dataframe
from tripmart.sources.tables import TABLE_TYPES, has_table, read_table
from tripmart.workspace import broadcast_if_small

ZONE_CSV = "zone_lookup.csv"
ZONE_FIELD_COUNT = 4
MAX_BROADCAST_ZONES = 100_000

# Labels for codes 1, 2, ... from the public yellow-taxi data dictionary, used when the input has no lookup table.
STANDARD_LABELS = {
    "vendor_codes": ("Creative Mobile Technologies", "VeriFone Inc."),
    "payment_codes": (
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
    ),
    "rate_codes": (
        "Standard rate",
        "JFK",
        "Newark",
        "Nassau/Westchester",
        "Negotiated fare",
        "Group ride",
    ),
}


def _null_if_missing_expr(expr: str) -> str:
    return f"IF({expr} IN ('', 'N/A'), NULL, {expr})"


def split_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header by field position, and add its ``field_count``.

    The count is null for a line with an unclosed quote.
    """
    data_lines = lines.filter("line_no > 1 AND line_text <> ''")
    return data_lines.selectExpr(
        "line_no", f"{split_csv_line('line_text')} AS fields"
    ).selectExpr(
        "line_no",
        f"{parse_value('get(fields, 0)', 'bigint')} AS zone_id",
        f"{_null_if_missing_expr('get(fields, 1)')} AS borough",
        f"{_null_if_missing_expr('get(fields, 2)')} AS zone",
        f"{_null_if_missing_expr('get(fields, 3)')} AS service_zone",
        "array_size(fields) AS field_count",
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the zone lookup CSV, dropping malformed lines. Empty and ``N/A`` fields become null."""
    return (
        split_zone_lines(lines)
        .filter(f"field_count = {ZONE_FIELD_COUNT}")
        .drop("field_count")
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension from the ``zone_lookup`` table, falling back to its CSV file.

    Spark knows the table's size but greatly overestimates the parsed CSV's, so a row count decides its broadcast.
    """
    csv_path = f"{data_dir}/{ZONE_CSV}"
    if folders.exists(spark, csv_path) and not has_table(
        spark, data_dir, "zone_lookup"
    ):
        return broadcast_if_small(
            parse_zone_lines(read_lines(spark, csv_path)).drop("line_no"),
            MAX_BROADCAST_ZONES,
        )
    return read_table(spark, data_dir, "zone_lookup").selectExpr(
        "locationid AS zone_id",
        f"{_null_if_missing_expr('borough')} AS borough",
        f"{_null_if_missing_expr('zone_name')} AS zone",
        f"{_null_if_missing_expr('service_zone')} AS service_zone",
    )


def read_zones_if_exists(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the zone dimension, or return None if neither the lookup table nor its CSV file exists."""
    try:
        return read_zones(spark, data_dir)
    except FileNotFoundError:
        return None


def read_codes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a code lookup table from the input directory, falling back to the standard labels."""
    if has_table(spark, data_dir, table):
        return read_table(spark, data_dir, table)
    return create_small_dataframe(
        spark, enumerate(STANDARD_LABELS[table], 1), TABLE_TYPES[table]
    )


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all four dimensions, keyed by table name."""
    return {
        "dim_vendor": read_codes(spark, data_dir, "vendor_codes"),
        "dim_payment": read_codes(spark, data_dir, "payment_codes"),
        "dim_ratecode": read_codes(spark, data_dir, "rate_codes"),
        "dim_zone": read_zones(spark, data_dir),
    }
