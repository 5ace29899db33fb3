"""Incrementally maintain a data profile and a uniform sample for each monthly file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.literals import is_in
from tripmart.operators.profiling import aggregate_per_column
from tripmart.operators.sampling import SAMPLE_KEY, SamplingConfig, update_samples
from tripmart.plans.samples import SAMPLE_SIZE
from tripmart.schemas import NUMERIC_COLUMNS, TRIP_COLUMNS
from tripmart.sources.files import read_or_empty, write_and_read_parquet
from tripmart.sources.landing import ROW_ID_COLUMNS
from tripmart.streaming.arrivals import ARRIVING_TRIP_TYPES
from tripmart.streaming.sinks import rewrite_partitions, start

_SAMPLING_CONFIG = SamplingConfig(
    "monthly sample", per_file=True, identity=ROW_ID_COLUMNS
)
_PARTIAL_PROFILE_AGGREGATES = {
    "row_count": "count(*)",
    "value_count": "count({0})",
    "min": "min({0})",
    "max": "max({0})",
    "sum": "sum({0})",
}
_PARTIAL_PROFILE_TYPES = {
    "file_month": "string",
    "column_name": "string",
    "row_count": "bigint",
    "value_count": "bigint",
    "min": "double",
    "max": "double",
    "sum": "double",
}


def track_file_profiles(
    trip_stream: DataFrame,
    output_dir: str,
    sample_size: int = SAMPLE_SIZE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``profile_parts`` and ``samples`` from a stream returned by ``read_trip_stream``."""
    writer = trip_stream.writeStream.foreachBatch(
        partial(absorb_batch, output_dir, sample_size)
    )
    return start(writer, output_dir, trigger_interval)


def absorb_batch(
    output_dir: str, sample_size: int, batch: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch's partial aggregates under its batch ID, and merge its rows into the monthly samples."""
    spark = batch.sparkSession
    grouped_by_month = batch.selectExpr(
        "file_month", *map(_numeric_profile_expr, TRIP_COLUMNS)
    ).groupBy("file_month")
    batch_stats_df = write_and_read_parquet(
        aggregate_per_column(
            grouped_by_month, TRIP_COLUMNS, **_PARTIAL_PROFILE_AGGREGATES
        ),
        f"{output_dir}/profile_parts/batch={batch_id}",
    )
    row_counts_by_month = dict(
        batch_stats_df.select("file_month", "row_count").collect()
    )

    def merge_samples() -> DataFrame:
        existing_df = read_samples(spark, output_dir).filter(
            is_in("file_month", row_counts_by_month)
        )
        return update_samples(
            existing_df, batch, row_counts_by_month, sample_size, _SAMPLING_CONFIG
        )

    rewrite_partitions(
        spark, f"{output_dir}/samples", "file_month", batch_id, merge_samples
    )


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Aggregate all batches into row and null counts per file and column, plus min, max and mean for numeric columns."""
    batch_stats_df = read_or_empty(
        spark, f"{output_dir}/profile_parts", _PARTIAL_PROFILE_TYPES
    )
    numeric_filter = f"FILTER (WHERE {is_in('column_name', NUMERIC_COLUMNS)})"
    return batch_stats_df.groupBy("file_month", "column_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(row_count - value_count) AS null_count"),
        F.expr(f"min(min) {numeric_filter} AS min"),
        F.expr(f"max(max) {numeric_filter} AS max"),
        F.expr(f"try_divide(sum(sum) {numeric_filter}, sum(value_count)) AS mean"),
    )


def read_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current sample for each file."""
    return read_or_empty(
        spark, f"{output_dir}/samples", {**ARRIVING_TRIP_TYPES, SAMPLE_KEY: "bigint"}
    )


def read_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per file with its row count, number of null passenger counts, fare statistics and sample size."""
    fare_filter = "FILTER (WHERE column_name = 'fare_amount')"
    profiles_df = (
        read_profiles(spark, output_dir)
        .groupBy("file_month")
        .agg(
            F.expr("max(row_count) AS row_count"),
            F.expr(
                "max(null_count) FILTER (WHERE column_name = 'passenger_count') AS null_passengers"
            ),
            F.expr(f"max(min) {fare_filter} AS min_fare"),
            F.expr(f"max(max) {fare_filter} AS max_fare"),
            F.expr(f"max(mean) {fare_filter} AS avg_fare"),
        )
    )
    sample_sizes_df = (
        read_samples(spark, output_dir)
        .groupBy("file_month")
        .agg(F.expr("count(*) AS sample_rows"))
    )
    return profiles_df.join(sample_sizes_df, "file_month", "left").fillna(
        {"sample_rows": 0}
    )


def _numeric_profile_expr(name: str) -> str:
    """Return SQL that converts a column to double. Non-numeric columns only need null counts, so they map to 0 or null."""
    return (
        f"double({name}) AS {name}"
        if name in NUMERIC_COLUMNS
        else f"nvl2({name}, 0D, NULL) AS {name}"
    )
