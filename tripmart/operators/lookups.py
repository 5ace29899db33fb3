"""Enrich rows with labels from lookup tables.

These joins add no hints. Spark broadcasts a lookup table if it fits within ``spark.sql.autoBroadcastJoinThreshold``,
or if its reader found it small enough by row count. Otherwise Spark uses a shuffle join, and adaptive query execution
splits skewed zone partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, how: str = "left", **labels: str
) -> DataFrame:
    """Join ``join_key`` to the lookup table's first column and add ``labels``, given as ``alias=source_column``."""
    label_exprs = (f"{column} AS {alias}" for alias, column in labels.items())
    labels_df = lookup_df.selectExpr(f"{lookup_df.columns[0]} AS _id", *label_exprs)
    return df.join(labels_df, F.expr(f"{join_key} = _id"), how).drop("_id")


def with_zone_names(
    df: DataFrame,
    zones_df: DataFrame,
    pickup_key: str = "pulocationid",
    dropoff_key: str = "dolocationid",
) -> DataFrame:
    """Add the pickup and dropoff zone and borough, which are null for unmatched ids."""
    df = join_lookup(
        df, pickup_key, zones_df, pickup_zone="zone", pickup_borough="borough"
    )
    return join_lookup(
        df, dropoff_key, zones_df, dropoff_zone="zone", dropoff_borough="borough"
    )


def enrich_trips(
    trips_df: DataFrame, zones_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Left join zone names and the payment description onto raw trips."""
    return join_lookup(
        with_zone_names(trips_df, zones_df),
        "payment_type",
        payments_df,
        payment_desc="payment_desc",
    )


def enrich_facts(facts_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the dimension labels for all five foreign keys onto facts."""
    facts_df = join_lookup(
        facts_df, "vendor_id", dimensions["dim_vendor"], vendor_name="vendor_name"
    )
    facts_df = join_lookup(
        facts_df,
        "payment_type_id",
        dimensions["dim_payment"],
        payment_desc="payment_desc",
    )
    facts_df = join_lookup(
        facts_df,
        "ratecode_id",
        dimensions["dim_ratecode"],
        ratecode_desc="ratecode_desc",
    )
    return with_zone_names(
        facts_df, dimensions["dim_zone"], "pu_location_id", "do_location_id"
    )


def filter_zones_by_name(zones_df: DataFrame, name: str | None) -> DataFrame:
    """Filter a zone lookup table or report by exact zone name. Multiple ids can share a name."""
    return zones_df.filter(F.col("zone") == name)


def get_most_common_zone_name(zones_df: DataFrame) -> str | None:
    """Return the zone name shared by the most ids, breaking ties alphabetically, or None if no zone has a name."""
    top_row = (
        zones_df.filter("zone IS NOT NULL")
        .groupBy("zone")
        .count()
        .orderBy(F.desc("count"), "zone")
        .first()
    )
    return top_row and top_row.zone
