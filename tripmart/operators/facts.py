"""Transform clean trips into fact table rows."""

import re

from pyspark.sql import DataFrame

from tripmart.functions.literals import literal
from tripmart.functions.numeric import clamp, round_to_cents
from tripmart.operators.cleaning import DEFAULT_RULES, TripRules, clean_trips
from tripmart.operators.numbering import Numbered, number_rows
from tripmart.schemas import (
    FACT_TABLE_TYPES,
    FACT_TYPES,
    FOREIGN_KEYS,
    WAREHOUSE_COLUMN_MAPPING,
)

# The range to which each ratio is clamped before it is stored.
RATIO_LIMITS = {"tip_pct": (0.0, 99999.99), "price_per_mile": (0.0, 99999999.9999)}

# Files load in order. Within a file, sort by the dashboard filter columns from low to high cardinality, so that
# values form long runs and Parquet's row-group and page statistics allow data skipping.
FACT_SORT_COLUMNS = (
    "file_month",
    "year",
    "month",
    "payment_type_id",
    "hour",
    "pu_location_id",
    "do_location_id",
    "pickup_datetime",
)

_DECIMAL_TYPE_PATTERN = re.compile(r"decimal\((?P<digits>\d+),(?P<places>\d+)\)")


def rename_to_warehouse_columns(df: DataFrame) -> DataFrame:
    """Rename raw or clean columns to match the warehouse schema."""
    return df.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)


def conform_facts(clean_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Convert clean trips with valid foreign keys to fact rows."""
    return select_fact_columns(clean_df.filter(rules.has_valid_keys()))


def select_fact_columns(clean_df: DataFrame) -> DataFrame:
    """Select ``file_month`` and the fact columns from clean trips.

    Codes are cast to integers. Measures have their final values but remain doubles, which are much cheaper to sort
    and sum; ``cast_to_warehouse_types`` converts them to decimals. Amounts that would overflow their type become null.
    """
    renamed_df = rename_to_warehouse_columns(clean_df)
    return renamed_df.selectExpr(
        "file_month", *(f"{_fact_column_expr(name)} AS {name}" for name in FACT_TYPES)
    )


def build_facts(trips_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Clean and conform raw trips, batch or streaming, without a shuffle."""
    return conform_facts(clean_trips(trips_df, rules), rules)


def assign_trip_ids(facts_df: DataFrame, first_id: int = 1) -> Numbered:
    """Assign sequential ``trip_id`` values in load order, so that each file gets a contiguous range."""
    return number_rows(
        facts_df, FACT_SORT_COLUMNS, "trip_id", first_id, partition_by=["file_month"]
    )


def cast_to_warehouse_types(facts_df: DataFrame) -> DataFrame:
    """Cast each column to its type in the warehouse schema."""
    return facts_df.selectExpr(
        *(f"{_warehouse_cast_expr(name)} AS {name}" for name in facts_df.columns)
    )


def cast_measures_to_double(facts_df: DataFrame) -> DataFrame:
    """Cast decimal columns back to doubles."""
    return facts_df.selectExpr(
        *(
            f"CAST({name} AS DOUBLE) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in facts_df.dtypes
        )
    )


def _fact_column_expr(name: str) -> str:
    dtype = FACT_TYPES[name]
    if name in RATIO_LIMITS:
        return clamp(name, RATIO_LIMITS[name])
    if name in FOREIGN_KEYS:
        return f"try_cast({name} AS SMALLINT)"
    if dtype == "smallint":
        return f"try_cast(coalesce({name}, 0) AS SMALLINT)"
    if decimal_match := _DECIMAL_TYPE_PATTERN.fullmatch(dtype):
        overflow_threshold = 10 ** (int(decimal_match["digits"]) - 2) - 0.005
        return f"IF(abs({name}) < {literal(overflow_threshold)}, {round_to_cents(name)}, NULL)"
    return name


def _warehouse_cast_expr(name: str) -> str:
    dtype = FACT_TABLE_TYPES[name]
    if decimal_match := _DECIMAL_TYPE_PATTERN.fullmatch(dtype):
        # Spark casts doubles to decimals via strings. Casting via the unscaled integer takes half the time.
        scale = int(decimal_match["places"])
        unscaled_expr = f"CAST(bigint(rint(double({name}) * {10**scale})) AS DECIMAL({decimal_match['digits']}, 0))"
        return f"CAST({unscaled_expr} * {10**-scale:.{scale}f} AS {dtype})"
    return f"CAST({name} AS {dtype})"
