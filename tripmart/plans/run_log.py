"""Small log tables that record the outcome of each job run per monthly file."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import folders
from tripmart.sources.files import read_or_empty


def get_last_run_number(spark: SparkSession, path: str) -> int:
    """Return the highest ``run=<number>`` partition value under ``path``, or 0 if there are none."""
    run_numbers = (
        name.removeprefix("run=")
        for name in folders.list_children(spark, path)
        if name.startswith("run=")
    )
    return max(map(int, run_numbers), default=0)


@dataclass(frozen=True)
class RunLog:
    """A Parquet table partitioned by run, so an interrupted run cannot corrupt earlier entries."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]

    def last_run(self) -> int:
        """Return the latest run number, including runs whose write did not complete."""
        return get_last_run_number(self.spark, self.path)

    def write(self, run: int, entries_df: DataFrame) -> None:
        """Overwrite the partition for ``run``. Expects at most one entry per ``file_month``."""
        entries_df.selectExpr(*self.types).write.parquet(
            f"{self.path}/run={run}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all entries, including the ``run`` partition column."""
        return read_or_empty(self.spark, self.path, {**self.types, "run": "int"})

    def latest(self) -> DataFrame:
        """Return the latest entry for each ``file_month``."""
        entries_df = self.read().selectExpr(
            "*", "max(run) OVER (PARTITION BY file_month) AS last_run"
        )
        return entries_df.filter("run = last_run").drop("last_run")
