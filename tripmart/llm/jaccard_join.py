"""Jaccard self-join of word n-gram sets, implemented as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, A times its transpose gives every pairwise intersection size. Almost
all of that product can be pruned using sizes alone, and the rest is computed in tiles of bounded size:

1. Deduplicate identical sets.
2. Prune rows that have too many n-grams unique to them to reach the threshold.
3. Assign the remaining rows to blocks by their size and rarest n-grams, and split large blocks into strips.
4. In a large block, count rather than multiply the rows so close to its consensus that they must all match each other.
5. Multiply two strips per task, keeping only each row's match count and a spanning forest of the matches.

No step loses a match, and no task emits its full list of pairs. N-grams are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    to_list_array,
    hash_values,
    lengths_to_offsets,
    run_offsets,
    split_words,
    count_values,
    iter_text_batches,
)
from tripmart.llm.columns import select_id_and_text
from tripmart.llm.components import label_components
from tripmart.llm.scratch import Scratch, materialize_result, broadcast_if_small
from tripmart.llm.set_blocks import (
    build_candidate_blocks,
    build_duplicate_edges,
    deduplicate_sets,
    threshold_to_fraction,
)
from tripmart.llm.tiles import STRIP_ROWS, multiply_blocks

COLUMN_BLOCK_ENTRIES = 500_000
ROW_BLOCK_ROWS = 4096

_MIN_HASH_VALUE = -(1 << 63)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_MULTIPLE_OWNERS = -1


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Match documents whose sets of ``width``-word shingles have at least the given Jaccard similarity.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id in its connected component) and
    n_links (the number of other rows it matches). The threshold is inclusive. ``strip_rows`` only affects task size.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words is one shingle,
    and a null or wordless text has no shingles and no matches. Rows with a duplicate id each get a result and share a
    component. A row with a null id is excluded from matching: it gets its shingle count, zero links and no component.
    Empty input returns an empty result.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word.")
    min_similarity = threshold_to_fraction(threshold)
    texts = select_id_and_text(docs)
    column_fraction = min(2 * (1 - min_similarity), Fraction(1))
    with Scratch(docs.sparkSession) as scratch:
        doc_sets = scratch.save(
            _build_incidence_matrix(texts, width, column_fraction).withColumn(
                "set_id", F.monotonically_increasing_id()
            )
        )
        distinct_sets = scratch.save(
            deduplicate_sets(doc_sets.filter("doc_id IS NOT NULL"))
        )
        candidate_sets = scratch.save(
            _prune_unmatchable_sets(
                distinct_sets, doc_sets, min_similarity, column_fraction
            )
        )
        matrix = scratch.save(_compute_full_shingle_sets(candidate_sets, texts, width))
        links = multiply_blocks(
            matrix,
            build_candidate_blocks(matrix, min_similarity, scratch),
            min_similarity,
            strip_rows,
            scratch,
        )

        sets_with_links = distinct_sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        link_counts = scratch.save(
            sets_with_links.selectExpr(
                "digest", "copies - 1 + coalesce(links, 0) AS n_links"
            )
        )
        edges = build_duplicate_edges(doc_sets, distinct_sets).union(
            links.select("doc_id", "other_id")
        )
        result = label_components(
            doc_sets.join(link_counts, "digest", "left"), edges, scratch
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "component_id",
            "if(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links",
        )
        return materialize_result(result, "jaccard-components")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its rows and columns.

    Rows with a null id or no words match nothing, so they are kept.
    """
    duplicate_ids = (
        jaccard_join(docs, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for batch in iter_text_batches(texts):
        words = split_words(batch)
        hashes = hash_values(words.spellings)[words.codes]
        shingles = _rolling_hash(hashes, width)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                yield count_values(shingles[start : end - width + 1])[0]
            else:
                yield _rolling_hash(hashes[start:end], max(end - start, 1))


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, width):
        window_hashes = (
            window_hashes ^ (window_hashes >> 29)
        ) * _HASH_MULTIPLIER + hashes[offset : offset + n_windows]
    return window_hashes


def _build_incidence_matrix(
    texts: DataFrame, width: int, column_fraction: Fraction
) -> DataFrame:
    """Return each full shingle set's size and digest, and its hashes in the lowest ``column_fraction`` of the range."""
    max_hash = _MIN_HASH_VALUE + int(column_fraction * ((1 << 64) - 1))

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, elements = [], [], []
            for shingles in _iter_shingle_sets(batch["text"], width):
                digests.append(xxhash.xxh3_128_digest(shingles))
                sizes.append(len(shingles))
                elements.append(shingles[shingles <= max_hash])
            element_lists = to_list_array(
                np.concatenate(elements),
                lengths_to_offsets([len(row) for row in elements]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "size": sizes,
                    "elements": element_lists,
                }
            )

    return texts.mapInArrow(
        compute_shingles, "doc_id long, digest binary, size long, elements array<long>"
    )


def _prune_unmatchable_sets(
    distinct_sets: DataFrame,
    doc_sets: DataFrame,
    threshold: Fraction,
    column_fraction: Fraction,
) -> DataFrame:
    """Drop sets that provably cannot reach the threshold because too many of their elements occur in no other set.

    For typical text, checking a fraction of 2 * (1 - threshold) of the matrix columns is enough to prove this. Sets
    for which the check is inconclusive are kept. Each column is deduplicated map-side before being shuffled to its
    column block, and the counts are then shuffled back by row block.
    """
    estimated_entries = (
        distinct_sets.agg(F.sum("size")).first()[0] or 0
    ) * column_fraction
    n_blocks = max(ceil(estimated_entries / COLUMN_BLOCK_ENTRIES), 4)
    block_width = int(column_fraction * (1 << 64) / n_blocks) + 1

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner_ids = np.repeat(
                batch["set_id"].to_numpy(),
                pc.list_value_length(batch["elements"]).to_numpy(),
            )
            columns, owner_ids = _find_unique_owners(
                batch["elements"].flatten().to_numpy(), owner_ids
            )
            yield pa.record_batch(
                _group_entries_by_block(
                    columns // block_width, columns=columns, holders=owner_ids
                )
            )

    def count_unique_elements(block: pa.Table) -> pa.Table:
        _, owner_ids = _find_unique_owners(
            *(
                pc.list_flatten(block[name]).to_numpy()
                for name in ("columns", "holders")
            )
        )
        owner_ids, counts = count_values(owner_ids[owner_ids != _MULTIPLE_OWNERS])
        return pa.table(
            _group_entries_by_block(
                owner_ids // ROW_BLOCK_ROWS, holders=owner_ids, counts=counts
            )
        )

    def sum_partial_counts(block: pa.Table) -> pa.Table:
        owner_ids, counts = (
            pc.list_flatten(block[name]).to_numpy() for name in ("holders", "counts")
        )
        totals = np.bincount(owner_ids % ROW_BLOCK_ROWS, counts).astype(np.int64)
        row_offsets = np.flatnonzero(totals)
        return pa.table(
            {
                "set_id": block["block"][0].as_py() * ROW_BLOCK_ROWS + row_offsets,
                "own": totals[row_offsets],
            }
        )

    unique_counts = (
        doc_sets.join(
            broadcast_if_small(distinct_sets.select("set_id")), "set_id", "left_semi"
        )
        .select("set_id", "elements")
        .mapInArrow(transpose, "block long, columns array<long>, holders array<long>")
        .groupBy("block")
        .applyInArrow(
            count_unique_elements, "block long, holders array<long>, counts array<long>"
        )
        .groupBy("block")
        .applyInArrow(sum_partial_counts, "set_id long, own long")
    )
    can_reach_threshold = f"(size - coalesce(own, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    return (
        distinct_sets.join(unique_counts, "set_id", "left")
        .filter(can_reach_threshold)
        .drop("own")
    )


def _group_entries_by_block(
    block_ids: np.ndarray, **entries: np.ndarray
) -> dict[str, pa.Array]:
    """Group entries into one row of lists per block. The input must be sorted by block."""
    offsets = run_offsets(block_ids)
    return {
        "block": pa.array(block_ids[offsets[:-1]]),
        **{name: to_list_array(values, offsets) for name, values in entries.items()},
    }


def _find_unique_owners(
    columns: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(columns)
    offsets = run_offsets(columns[order])
    first_indices = order[offsets[:-1]]
    return columns[first_indices], np.where(
        np.diff(offsets) == 1, owner_ids[first_indices], _MULTIPLE_OWNERS
    )


def _compute_full_shingle_sets(
    candidate_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Add all elements to the given sets. Re-shingling these few texts is cheaper than storing the full matrix."""
    candidate_texts = texts.join(
        broadcast_if_small(candidate_sets.select("doc_id")), "doc_id", "left_semi"
    )
    elements = (
        _build_incidence_matrix(candidate_texts, width, Fraction(1))
        .select("digest", "elements")
        .dropDuplicates(["digest"])
    )
    return candidate_sets.join(elements, "digest").drop("digest")
