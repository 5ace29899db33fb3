"""Streaming jobs that build fact rows from incoming trips and detect fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import month_from_label, year_from_label
from tripmart.operators.cleaning import DEFAULT_RULES, TripRules
from tripmart.operators.facts import cast_to_warehouse_types, build_facts
from tripmart.operators.outliers import FareBaseline, flag_fare_outliers
from tripmart.schemas import FACT_TYPES
from tripmart.sources.files import read_or_empty
from tripmart.streaming.sinks import append_stream

_STREAMED_FACT_TYPES = {"file_month": "string", **FACT_TYPES}


def load_facts(
    trip_stream: DataFrame,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Build fact rows from the trip stream and append them to ``facts``, partitioned by pickup year and month."""
    # Salt rows that match their file month with the input partition ID, so a high-volume month is spread across tasks.
    # The few rows from other months are grouped by month alone; otherwise every task would write small files for them.
    in_file_month = f"year = {year_from_label('file_month')} AND month = {month_from_label('file_month')}"
    facts_df = build_facts(trip_stream, rules).selectExpr(
        "*", f"IF({in_file_month}, spark_partition_id(), -1) AS _source"
    )
    repartitioned_df = cast_to_warehouse_types(
        facts_df.repartition("year", "month", "_source").drop("_source")
    )
    return append_stream(
        repartitioned_df,
        output_dir,
        "facts",
        trigger_interval,
        partition_by=["year", "month"],
    )


def read_facts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the fact rows from all committed batches."""
    return read_or_empty(spark, f"{output_dir}/facts", _STREAMED_FACT_TYPES)


def detect_fare_outliers(
    trip_stream: DataFrame,
    baseline: FareBaseline,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Detect fare outliers against a fixed baseline and append them to ``outliers``. The query is stateless."""
    outliers_df = flag_fare_outliers(
        cast_to_warehouse_types(build_facts(trip_stream, rules)), baseline
    )
    return append_stream(outliers_df, output_dir, "outliers", trigger_interval)


def read_outliers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the outlier fact rows from all committed batches, with their ``z_score``."""
    return read_or_empty(
        spark, f"{output_dir}/outliers", {**_STREAMED_FACT_TYPES, "z_score": "double"}
    )
