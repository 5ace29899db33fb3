"""Intermediate tables on shared storage. They truncate lineage, so executor loss recomputes one step, not the job."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import using
from tripmart.workspace import make_unique_path

MAX_BROADCAST_KEYS = 1_000_000

_BYTES_PER_KEY = 48
# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """Context manager that stores one operator run's intermediate tables in a new directory, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that reads from the stored table."""
        return _write_and_read(
            self._spark, rows, f"{self._folder}/{next(self._numbers)}"
        )


def materialize_result(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a result outside the scratch directory so that it survives cleanup."""
    return _write_and_read(
        rows.sparkSession, rows, make_unique_path(rows.sparkSession, label)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small enough; otherwise leave ``df`` to a shuffle join.

    Expects a materialized DataFrame of numeric and string columns.
    """
    string_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    estimated_bytes = (
        df.agg(F.sum(sum(string_lengths, F.lit(_BYTES_PER_KEY)))).first()[0] or 0
    )
    return (
        F.broadcast(df)
        if estimated_bytes <= MAX_BROADCAST_KEYS * _BYTES_PER_KEY
        else df
    )


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with using(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)
