"""Pack documents into training sequences using first-fit decreasing bin packing within independent random groups."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tripmart.llm.columns import select_id_and_text
from tripmart.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, tokenize

GROUP_BYTES = 8 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A sequence id stores its index within the group in this many low bits, and the group id in the high bits.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    group_bytes: int = GROUP_BYTES,
    seed: int = 42,
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``capacity`` tokens, and return one row per piece.

    A document is split only if it exceeds the capacity, into full sequences plus a remainder. A piece holds ``length``
    token ids from position ``start`` of its document, placed at ``offset`` in its sequence. Documents are partitioned
    by a seeded hash into groups of about ``group_bytes`` of text, regardless of source, so each group fits in a task
    and wastes little more than its last sequence. Sequence ids are unique but not consecutive.

    A null or empty text yields only the end-of-text token. Pieces of equal length are placed in doc_id order. Duplicate
    rows are packed once per occurrence, and a null id stays null. Empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_groups = ceil(total_bytes / group_bytes)
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    group_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "ids"), F.lit(n_groups)).cast(
        "int"
    )
    partitioned_docs = (
        tokenize(texts, vocabulary)
        .withColumn("group", group_id)
        .repartitionById(n_partitions, "group")
    )
    return partitioned_docs.groupBy("group").applyInArrow(
        lambda group_docs: _pack_group(group_docs, capacity), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to the capacity, n_tokens, and its document ids and offsets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .withColumns(
            {
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
                "ids": padded_ids,
            }
        )
        .drop("pieces")
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset, placing items longest first into the first bin with enough space.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space of any bin below it,
    so finding and updating a bin takes logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= lengths[item] else 2 * node + 1
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= lengths[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_group(group_docs: pa.Table, capacity: int) -> pa.Table:
    group_docs = group_docs.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    token_bytes, byte_offsets = get_bytes_and_offsets(
        group_docs["ids"].combine_chunks()
    )
    doc_tokens = np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(group_docs)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths.tolist(), capacity)
    return pa.table(
        {
            "doc_id": group_docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": (group_docs["group"][0].as_py() << _SEQUENCE_BITS)
            + np.array(bins),
            "offset": offsets,
            "ids": to_binary_array(
                token_bytes, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )
