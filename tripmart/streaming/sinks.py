"""Idempotent streaming sinks that make it safe to retry a micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.session import WIDE_ROW_SETTINGS, using
from tripmart.sources import folders
from tripmart.sources.files import overwrite_partitions, write


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<output_dir>/progress``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def append_stream(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to a Parquet table with exactly-once semantics: Spark readers see only files from committed batches."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{output_dir}/{table_name}")
        .partitionBy(*partition_by)
    )
    with using(df.sparkSession, WIDE_ROW_SETTINGS):
        return start(writer, output_dir, trigger_interval)


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    partition_by: str,
    batch_id: int,
    build_partitions: Callable[[], DataFrame],
) -> None:
    """Idempotently overwrite partitions of a table with data derived from those same partitions.

    The data is first staged in ``<path>_pending`` under the batch ID. If the job fails mid-overwrite, the retried
    batch reuses the staged data instead of reading the partially overwritten table. Each partition is written as
    a single file, so its size must be bounded.
    """
    staging_dir = f"{path}_pending"
    batch_dir = f"{staging_dir}/batch={batch_id}"
    if not (
        folders.is_write_complete(spark, staging_dir)
        and folders.exists(spark, batch_dir)
    ):
        write(
            build_partitions().withColumn("batch", F.lit(batch_id)),
            staging_dir,
            ["batch"],
        )
    if folders.exists(spark, batch_dir):
        overwrite_partitions(
            spark.read.parquet(batch_dir).repartition(partition_by),
            path,
            [partition_by],
        )
