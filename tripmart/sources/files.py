"""Table readers and writers shared by the jobs. Writes overwrite the job's previous output."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import to_ddl
from tripmart.session import WIDE_ROW_SETTINGS, get_small_scan_settings, using
from tripmart.sources import folders
from tripmart.workspace import map_concurrently

_CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Options for ``write`` that guarantee a lossless round trip through ``read_csv``.
CSV_WRITE_OPTIONS = {
    "format": "csv",
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV is not splittable, so cap the file size to keep each read task small.
    "maxRecordsPerFile": 500_000,
}
# Use a null sentinel that never occurs in the data, so quoted empty strings stay distinct from nulls.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "nullValue": "\0",
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few tuples of primitives without starting Python workers. Omitted values are null."""
    records_json = json.dumps([dict(zip(schema, record)) for record in records])
    parsed = F.from_json(F.lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] = WIDE_ROW_SETTINGS,
    **options,
) -> None:
    """Overwrite the table at ``path``, as Parquet unless ``options`` specifies another ``format``.

    Partitioned writes sort all rows within each task, so they use smaller input splits.
    """
    spark = rows.sparkSession
    with using(
        spark,
        {**get_small_scan_settings(spark), **settings} if partition_by else settings,
    ):
        rows.write.save(
            path,
            mode="overwrite",
            partitionBy=list(partition_by),
            **{"format": "parquet", **options},
        )


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], **options
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    write(rows, path, partition_by, partitionOverwriteMode="dynamic", **options)


def write_and_read_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, with any partition columns last."""
    write(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_read_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<output_dir>/<name>`` and read them back."""
    return dict(
        zip(
            tables,
            map_concurrently(
                spark,
                tables,
                lambda name: write_and_read_parquet(
                    tables[name], f"{output_dir}/{name}"
                ),
            ),
        )
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table persisted between runs, or return an empty DataFrame if it does not exist yet."""
    if not folders.exists(spark, path):
        return create_small_dataframe(spark, [], schema).limit(0)
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read CSV files written by a job, failing on any header or value that does not match ``schema``."""
    return spark.read.schema(to_ddl(schema)).options(**_CSV_READ_OPTIONS).csv(path)


def write_and_read_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files and read them back."""
    write(rows, path, **CSV_WRITE_OPTIONS)
    return read_csv(rows.sparkSession, path, dict(rows.dtypes))
