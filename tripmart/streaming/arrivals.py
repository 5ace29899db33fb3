"""Streaming file sources for incoming trips."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_TRIP_TYPES, to_ddl
from tripmart.sources import folders
from tripmart.sources.files import write
from tripmart.sources.landing import (
    LANDED_TRIP_TYPES,
    ROW_ID_COLUMNS,
    with_row_id_columns,
)
from tripmart.sources.layouts import scan_by_schema, union_conformed
from tripmart.workspace import make_unique_path

ARRIVING_TRIP_TYPES = {
    **RAW_TRIP_TYPES,
    **{name: LANDED_TRIP_TYPES[name] for name in ROW_ID_COLUMNS},
}

_FILES_PER_REPLAYED_BATCH = 4


def read_trip_stream(
    spark: SparkSession,
    input_dir: str,
    schema: Mapping[str, str] = RAW_TRIP_TYPES,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files with the given ``schema`` from a directory, conformed to ``ARRIVING_TRIP_TYPES``."""
    raw_stream = _read_parquet_stream(spark, input_dir, schema, files_per_batch)
    return union_conformed(
        [with_row_id_columns(raw_stream, input_dir)], ARRIVING_TRIP_TYPES
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] = RAW_TRIP_TYPES,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table in roughly ``num_batches`` micro-batches to backfill a streaming job.

    If the table has too few files, or any that do not match ``schema``, it is first conformed and staged as small
    files on shared storage. Row IDs are preserved, so the job sees the same trips either way.
    """
    dfs = scan_by_schema(spark, path)
    num_files = len(folders.list_data_files(spark, path))
    if num_files > num_batches and all(dict(df.dtypes) == schema for df in dfs):
        return read_trip_stream(spark, path, schema, math.ceil(num_files / num_batches))
    trips_df = union_conformed(
        [with_row_id_columns(df, path) for df in dfs], ARRIVING_TRIP_TYPES
    )
    staging_dir = make_unique_path(spark, "replay")
    write(
        trips_df,
        staging_dir,
        maxRecordsPerFile=math.ceil(
            trips_df.count() / (num_batches * _FILES_PER_REPLAYED_BATCH)
        ),
    )
    return _read_parquet_stream(
        spark,
        staging_dir,
        ARRIVING_TRIP_TYPES,
        math.ceil(len(folders.list_data_files(spark, staging_dir)) / num_batches),
    )


def _read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)
