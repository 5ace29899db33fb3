"""Exact deduplication as a stateful stream over Parquet files of documents.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and row) of the first
document seen, but not its text. When a later document matches that digest, both texts are fetched by locator and
compared byte by byte. Every document is then recorded in a ledger, from which the dedup decisions are derived.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.literals import is_in, quoted
from tripmart.llm.columns import whole_text
from tripmart.llm.scratch import Scratch, materialize_result, broadcast_if_small
from tripmart.session import using
from tripmart.sources import folders
from tripmart.sources.files import read_or_empty, write
from tripmart.streaming.sinks import start
from tripmart.workspace import make_unique_path

MAX_LISTED_FILES = 20_000

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LEDGER_TYPES = {
    "doc_id": "bigint",
    "digest": "binary",
    "file": "string",
    "row": "bigint",
    "hit_id": "bigint",
    "variant": "string",
}
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state store partition would preallocate megabytes of disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


def start_dedup_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start a stream that records documents from ``source``, a Parquet file or folder, in the ledger in ``output_dir``.

    Without ``interval``, the stream stops after processing all available data. On restart it reads only new files.
    Source files must stay in place because locators reference them. The state is an aggregation, so each task shuffles
    one row per digest regardless of the number of duplicates. A replayed batch overwrites its own ledger partition.
    """
    # With the default maxFileAge, Spark would skip files modified more than a week before the newest file.
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    docs = _select_with_locators(reader.parquet(_as_stream_source(spark, source)))
    incoming = docs.select(
        digest(F.col("text")).alias("digest"), "doc_id", "file", "row"
    )
    first_seen = (
        incoming.withColumn("seen_at", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(F.struct("seen_at", "doc_id", "file", "row")).alias("first"))
        .select("digest", "first.doc_id", "first.file", "first.row")
    )
    events = first_seen.withColumn("retained", F.lit(True)).union(
        incoming.withColumn("retained", F.lit(False))
    )

    def write_ledger_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            write(
                _verify_digest_matches(scratch.save(batch), source, scratch),
                f"{output_dir}/ledger/batch={batch_id}",
            )

    with using(spark, _ROCKSDB_STATE_CONFIG):
        return start(
            events.writeStream.outputMode("update").foreachBatch(write_ledger_batch),
            output_dir,
            interval,
        )


def read_dedup_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per processed document: doc_id, keep_id, group_size, kept, digest (hex), file and row.

    Texts are compared byte by byte, with null treated as empty. Each duplicate group keeps the row with the largest
    id. Null ids sort lowest, and ties go to the last row by file and row index. Different texts with colliding digests
    stay in separate groups. The result is empty if no documents have been processed.
    """
    ledger = read_or_empty(spark, f"{output_dir}/ledger", _LEDGER_TYPES)
    entries = ledger.withColumn("content", F.struct("digest", "variant"))
    canonical_doc = F.max(F.struct("doc_id", "file", "row")).alias("keeper")
    duplicate_groups = (
        entries.groupBy("content")
        .agg(canonical_doc, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return entries.join(
        materialize_result(duplicate_groups, "copy-groups"), "content", "left"
    ).selectExpr(
        "doc_id",
        "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "keeper IS NULL OR keeper.file = file AND keeper.row = row AS kept",
        "lower(hex(digest)) AS digest",
        "file",
        "row",
    )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Run the dedup stream over all documents in ``source`` with fresh state and return ``read_dedup_decisions``."""
    output_dir = make_unique_path(spark, "exact-dedup")
    start_dedup_stream(spark, source, output_dir).awaitTermination()
    return read_dedup_decisions(spark, output_dir)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with ``find_exact_duplicates``, keeping all columns. The input is staged first to assign locators."""
    spark = docs.sparkSession
    source = make_unique_path(docs.sparkSession, "arrivals")
    aliases = [
        name.lower() if name.lower() == "text" else f"c{index}"
        for index, name in enumerate(docs.columns)
    ]
    columns = [
        F.col(quoted(name)).alias(alias) for name, alias in zip(docs.columns, aliases)
    ]
    write(
        docs.select(*columns, F.col("doc_id").cast("long").alias("doc_id")),
        source,
        compression="zstd",
    )

    duplicates = materialize_result(
        find_exact_duplicates(spark, source).filter("NOT kept").select("file", "row"),
        "dropped-copies",
    )
    staged = spark.read.parquet(source).select(*aliases, *_locator_columns())
    return (
        staged.join(broadcast_if_small(duplicates), ["file", "row"], "left_anti")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _as_stream_source(spark: SparkSession, path: str) -> str:
    """Return a folder or glob, as file streams require. A single file becomes a glob that matches only that file."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"There are no documents at {path}.")
    return path if folders.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"


def _locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _select_with_locators(scan: DataFrame) -> DataFrame:
    return scan.select("doc_id", whole_text().alias("text"), *_locator_columns())


def _verify_digest_matches(
    events: DataFrame, source: str, scratch: Scratch
) -> DataFrame:
    """Build a batch's ledger rows. Matches get the first-seen id as ``hit_id`` and any differing text as ``variant``."""
    incoming = events.filter("NOT retained")
    first_seen = (
        events.filter("retained")
        .drop("retained")
        .toDF("digest", "hit_id", "first_file", "first_row")
    )
    matches = scratch.save(
        incoming.join(first_seen, "digest").filter(
            "file != first_file OR row != first_row"
        )
    )
    locators = matches.select("file", "row").union(
        matches.select("first_file", "first_row").distinct()
    )
    texts = scratch.save(_fetch_texts(scratch.save(locators), source))

    first_texts = texts.selectExpr(
        "file AS first_file", "row AS first_row", "text AS first_text"
    )
    text_pairs = matches.join(texts, ["file", "row"]).join(
        first_texts, ["first_file", "first_row"], "left"
    )
    missing_doc_error = F.raise_error(
        F.concat(F.lit("A retained document is no longer in "), "first_file")
    )
    is_collision = F.col("text").cast("binary") != F.coalesce(
        F.col("first_text").cast("binary"), missing_doc_error
    )
    verified = text_pairs.select(
        "file", "row", "hit_id", F.when(is_collision, F.col("text")).alias("variant")
    )
    return incoming.join(verified, ["file", "row"], "left").select(*_LEDGER_TYPES)


def _fetch_texts(locators: DataFrame, source: str) -> DataFrame:
    """Fetch texts by locator, scanning only the referenced files unless there are more than ``MAX_LISTED_FILES``."""
    files = [
        row.file
        for row in locators.select("file").distinct().take(MAX_LISTED_FILES + 1)
    ]
    docs = _select_with_locators(
        locators.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(source)
    ).drop("doc_id")
    if len(files) <= MAX_LISTED_FILES:
        docs = docs.filter(is_in("file", files))
    return docs.join(broadcast_if_small(locators), ["file", "row"], "left_semi")
