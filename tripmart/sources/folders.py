"""Read-only path utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_visible_name(name: str) -> bool:
    return not name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names in sorted order, skipping hidden ones as Spark does. Empty if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(
        filter(
            _is_visible_name,
            (status.getPath().getName() for status in fs.listStatus(hadoop_path)),
        )
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file or a directory containing one at any depth."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    statuses = fs.listStatus(hadoop_path)
    visible = (
        status for status in statuses if _is_visible_name(status.getPath().getName())
    )
    return any(
        status.isFile() or has_data(spark, status.getPath().toString())
        for status in visible
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by a catalog."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of the files Spark would read at or under ``path``, which must exist."""
    listing_df = spark.read.text(escape_glob(path), recursiveFileLookup=True)
    return sorted(map(unquote, listing_df.inputFiles()))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def encode_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URI-encoded path as it appears in ``_metadata`` (e.g. a space becomes ``%20``)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def read_parquet_schema(spark: SparkSession, file_path: str) -> str:
    """Return a Parquet file's schema as a string, reading only the footer."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    metadata_filter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(),
        _get_filesystem_and_path(spark, file_path)[1],
        metadata_filter,
    )
    return footer.getFileMetaData().getSchema().toString()
