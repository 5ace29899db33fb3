"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Each shard stores a range of document ids in three headerless little-endian files:

- ``<shard>.tokens``: all token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary requires it;
- ``<shard>.offsets``: for n documents, n + 1 unsigned 64-bit offsets into the token array;
- ``<shard>.docs``: the signed 64-bit document ids.

The Parquet table ``manifest`` lists each shard with ``token_base``, the number of tokens in all preceding shards.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import to_binary_array, slice_by_size
from tripmart.llm.columns import select_id_and_text
from tripmart.llm.storage import resolve_filesystem
from tripmart.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, encode_batches
from tripmart.sources import folders

_SHARD_SCHEMA = "shard string, token_type string, n_docs long, n_tokens long"
_SHARD_FILE_KINDS = ("tokens", "offsets", "docs")
_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shards: int | None = None
) -> None:
    """Tokenize every document and write the token ids in ascending ``doc_id`` order to a folder with no manifest yet.

    If ``shards`` is omitted, Spark chooses the partition count as for any shuffle. Each task attempt writes under a
    unique name and the manifest lists only committed attempts, so executor loss leaves at most orphaned files. Null or
    empty text is encoded as just the end token. Rows with duplicate ids are all written, ordered by text. Rows with a
    null id come last and have no entry in ``.docs``. Empty input produces an empty manifest.
    """
    folder = folders.qualify_path(docs.sparkSession, folder)
    sort_cols = [F.col("doc_id").asc_nulls_last()]
    texts = select_id_and_text(docs)
    partitioned = (
        texts.repartitionByRange(shards, *sort_cols)
        if shards
        else texts.repartitionByRange(*sort_cols)
    )
    manifest = (
        partitioned.sortWithinPartitions(*sort_cols, "text")
        .mapInArrow(
            lambda batches: _write_shard(batches, folder, vocabulary), _SHARD_SCHEMA
        )
        .withColumn("position", F.spark_partition_id())
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("position"))
    manifest.withColumn(
        "token_base", cumulative_tokens - F.col("n_tokens")
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (its token offset in the corpus), n_tokens and 32-bit ``ids``.

    Reading fails if a shard's file lengths do not match the manifest.
    """
    folder = folders.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(folder, entry)

    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "position")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    token_type = "<u2" if vocabulary.size <= 1 << 16 else "<u4"
    shard = f"shard-{uuid.uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{shard}.{extension}")
            )
            for extension in _SHARD_FILE_KINDS
        )
        offsets_file.write(np.zeros(1, _OFFSET_TYPE))
        for doc_ids, token_ids, batch_offsets in encode_batches(
            chain([first_batch], batches), vocabulary
        ):
            tokens_file.write(token_ids.astype(token_type))
            offsets_file.write((n_tokens + batch_offsets[1:]).astype(_OFFSET_TYPE))
            docs_file.write(doc_ids.drop_null().to_numpy().astype(_DOC_ID_TYPE))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
    yield pa.record_batch(
        {
            "shard": [shard],
            "token_type": [token_type],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(folder: str, entry: dict) -> Iterator[pa.RecordBatch]:
    tokens, offsets, non_null_doc_ids = (
        _memory_map_array(f"{folder}/{entry['shard']}.{extension}", dtype)
        for extension, dtype in zip(
            _SHARD_FILE_KINDS, (entry["token_type"], _OFFSET_TYPE, _DOC_ID_TYPE)
        )
    )
    if (
        len(offsets) != entry["n_docs"] + 1
        or not len(tokens) == offsets[-1] == entry["n_tokens"]
    ):
        raise ValueError(f"The files of {entry['shard']} do not match the manifest.")
    offsets = offsets.astype(np.int64)
    doc_ids = pa.concat_arrays(
        [
            pa.array(non_null_doc_ids),
            pa.nulls(entry["n_docs"] - len(non_null_doc_ids), pa.int64()),
        ]
    )
    for batch_slice in slice_by_size(np.diff(offsets)):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_slice],
                "start": entry["token_base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    tokens[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE),
                    bounds - bounds[0],
                ),
            }
        )


def _memory_map_array(path: str, dtype: np.dtype | str) -> np.ndarray:
    filesystem, resolved_path = resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
