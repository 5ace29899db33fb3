"""Checkpoint intermediate results to shared storage, so executor loss causes a task retry rather than a job failure."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import WIDE_ROW_SETTINGS, using

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with its executor threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_session(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tripmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a path on shared storage that is unique across runs."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_root(df.sparkSession)
    with using(df.sparkSession, WIDE_ROW_SETTINGS):
        return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has at most ``max_rows`` rows; larger inputs use a shuffle join."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    func: Callable[[Item], Result],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run one independent Spark action per item in a thread pool, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
