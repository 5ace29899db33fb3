"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and a stage that converts every trip column generates one.
# This limit makes Spark fall back to per-operator codegen for such stages, which runs several times faster.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Whole-stage codegen is faster with highly selective filters, as it never unpacks the columns of dropped rows.
SELECTIVE_FILTER_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "65535"}
# 16 MB of Parquet holds about 700,000 trips, which need over ten times that much memory to sort or group.
_SMALL_SCAN_MAX_PARTITION_BYTES = 16 * 2**20

SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches are kept per zone and year; the default of 128 groups would force a sort of every trip.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Listing a few hundred monthly partition directories is faster on the driver than through a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A full pipeline run generates several hundred classes, and any evicted from the cache must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the stage ID from class names so that identical stages share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tripmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_small_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap input partition size for tasks that buffer all rows, keeping any lower limit."""
    key = "spark.sql.files.maxPartitionBytes"
    current_limit = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))
    return (
        {key: str(_SMALL_SCAN_MAX_PARTITION_BYTES)}
        if current_limit > _SMALL_SCAN_MAX_PARTITION_BYTES
        else {}
    )


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for actions started in the block, and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous_values[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])
