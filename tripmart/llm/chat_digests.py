"""Parse formatted chats and compute digests for reconciling the output with its source."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.chat_template import extract_loss_text, parse_formatted_chat
from tripmart.llm.scratch import materialize_result, broadcast_if_small

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "layouts": pa.string(),
    }
)
_CHATS_PER_BATCH = 4096


def digest_chats(parts: DataFrame) -> DataFrame:
    """Return one digest row per conversation from stored ``format_chats`` rows with ``conv_id`` and a sortable ``part``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask, and ``layouts`` lists the parts' layouts. Only multipart
    conversations are shuffled. SHA-256 is sequential, so their parts are streamed through one task in order rather
    than collected in memory.

    Rows with null formatted text are ignored, rows with a null conv_id form one conversation, and parts are not
    deduplicated. Empty input gives empty output.
    """
    parts = parts.selectExpr(
        "bigint(conv_id) AS conv_id", "part", "layout", "formatted", "loss_mask"
    )
    parts = parts.where("formatted IS NOT NULL")
    multipart_ids = (
        parts.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    long_ids = broadcast_if_small(materialize_result(multipart_ids, "long-chats"))
    is_long = F.expr("conv_id <=> long_id")

    single_part, multipart = (
        _parse_formatted_parts(parts.join(long_ids, is_long, how))
        for how in ("left_anti", "left_semi")
    )
    sorted_multipart = multipart.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    short_digests, long_digests = (
        df.drop("part").mapInArrow(
            _iter_digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
        )
        for df in (single_part, sorted_multipart)
    )
    return short_digests.union(long_digests)


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parts.withColumn("turns", parse_formatted_chat(formatted)).select(
        *("conv_id", "part", "layout"),
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        extract_loss_text(formatted, F.col("loss_mask")).alias("learned"),
        F.length(formatted).alias("formatted_chars"),
    )


def _iter_digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _CHATS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    layouts = set()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"])
        loss_hash.update(part["learned"].encode())
        layouts.add(part["layout"])
        n_turns += part["n_turns"]
        loss_chars += len(part["learned"])
        formatted_chars += part["formatted_chars"]
    layout_names = ",".join(sorted(layouts))
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        layout_names,
    )
