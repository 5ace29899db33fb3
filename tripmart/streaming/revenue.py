"""Streaming aggregation of monthly revenue by pickup borough."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.cleaning import DEFAULT_RULES, TripRules
from tripmart.operators.facts import build_facts
from tripmart.operators.warehouse_reports import (
    monthly_borough_revenue,
    aggregate_totals,
)
from tripmart.session import using
from tripmart.sources.files import read_or_empty
from tripmart.streaming.sinks import rewrite_partitions, start
from tripmart.workspace import materialize

_REVENUE_TYPES = {
    "year": "int",
    "month": "int",
    "borough": "string",
    "trips": "bigint",
    "revenue": "double",
    "tips": "double",
}

# The state has one row per month and zone, and only partial aggregates are shuffled. With a cluster's usual
# thousands of shuffle partitions, every micro-batch would commit thousands of nearly empty state files.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def track_revenue(
    trip_stream: DataFrame,
    zones: DataFrame,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals by month and zone ID in the state store, and upsert borough totals into ``revenue``.

    Trips are pre-aggregated map-side, and the zone lookup is joined only to the aggregates.
    """
    by_zone = aggregate_totals(
        build_facts(trip_stream, rules), "year", "month", "pu_location_id"
    )
    writer = by_zone.writeStream.outputMode("complete").foreachBatch(
        partial(upsert_totals, output_dir, zones)
    )
    with using(trip_stream.sparkSession, _SMALL_STATE_SETTINGS):
        return start(writer, output_dir, trigger_interval)


def upsert_totals(
    output_dir: str, zones: DataFrame, by_zone: DataFrame, batch_id: int
) -> None:
    """Upsert the borough totals, rewriting only the year partitions with new or changed rows."""
    spark = by_zone.sparkSession
    # State is committed only when the batch is evaluated, so materialize it even if the merge below is already staged.
    current_df = monthly_borough_revenue(materialize(by_zone), zones)

    def build_changed_partitions() -> DataFrame:
        existing_df = read_revenue(spark, output_dir).selectExpr(
            f"struct({', '.join(_REVENUE_TYPES)}) AS stored"
        )
        joined_df = current_df.join(
            existing_df, F.expr(f"struct({', '.join(_REVENUE_TYPES)}) = stored"), "left"
        )
        flagged_df = joined_df.selectExpr(
            "*", "bool_or(stored IS NULL) OVER (PARTITION BY year) AS touched"
        )
        return flagged_df.filter("touched").select(*_REVENUE_TYPES)

    rewrite_partitions(
        spark, f"{output_dir}/revenue", "year", batch_id, build_changed_partitions
    )


def read_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current monthly revenue totals by borough."""
    return read_or_empty(spark, f"{output_dir}/revenue", _REVENUE_TYPES)
