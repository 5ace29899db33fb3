"""Multiply the incidence matrix by its transpose, block by block, in tiles that each fit in one task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import concat_ranges, count_values
from tripmart.llm.scratch import Scratch, broadcast_if_small

STRIP_ROWS = 1024
STRIP_ENTRIES = 500_000

# Columns with more nonzeros than this go into a dense panel, which bounds the number of sparse pairwise products.
_SPARSE_COLUMN_THRESHOLD = 8
_PANEL_COLUMNS = 1024


def multiply_blocks(
    matrix: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    strip_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute similarity edges between the rows (set_id, doc_id, size, copies, elements) that share a block.

    Returns set_id, doc_id, other_id and links. A set's ``links`` sum to the number of matching documents that have a
    different set. The (doc_id, other_id) pairs yield the same connected components as the full edge list.
    """
    cliques = _find_cliques(matrix, members, threshold, strip_rows, scratch)
    clique_totals = cliques.groupBy("clique").agg(
        F.min("doc_id").alias("other_id"), F.sum("copies").alias("documents")
    )
    clique_edges = cliques.join(_prepare_for_skew_join(clique_totals), "clique")
    members_with_clique = members.join(
        cliques.select("set_id", "clique"), "set_id", "left"
    )
    tile_edges = (
        _replicate_rows_to_tiles(matrix, members_with_clique, strip_rows)
        .groupBy("block", "left_strip", "right_strip")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold),
            "set_id long, doc_id long, other_id long, links long",
        )
    )
    return scratch.save(
        tile_edges.union(
            clique_edges.selectExpr(
                "set_id", "doc_id", "other_id", "documents - copies"
            )
        )
    )


def _prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Add a rebalance hint, since Spark splits a skewed join key only if both sides come directly from a shuffle."""
    return df.hint("rebalance")


def _find_cliques(
    matrix: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    block_size_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the rows of large blocks that are guaranteed to match every other row in their ``clique``.

    Let C be the columns present in most rows of a group. The overlap of two rows is at least the sum of their overlaps
    with C, minus |C|. So if each overlaps C by |C| / 2 plus t / (1 + t) of its own size, they reach the threshold t.
    """
    large_blocks = scratch.save(
        members.groupBy("block").count().filter(F.col("count") > block_size_threshold)
    )
    if large_blocks.isEmpty():
        return matrix.selectExpr("set_id", "doc_id", "copies", "0L AS clique").limit(0)
    largest_block = F.max_by("block", F.struct("count", "block")).alias("clique")
    assignments = scratch.save(
        members.join(broadcast_if_small(large_blocks), "block")
        .groupBy("set_id")
        .agg(largest_block)
    )
    rows = scratch.save(matrix.join(broadcast_if_small(assignments), "set_id"))

    element_counts = (
        rows.select("clique", F.explode("elements").alias("element"))
        .groupBy("clique", "element")
        .count()
    )
    group_sizes = rows.groupBy("clique").agg(F.count("*").alias("voters"))
    majority_elements = (
        _prepare_for_skew_join(element_counts)
        .join(_prepare_for_skew_join(group_sizes), "clique")
        .filter("2 * count > voters")
    )
    consensus = scratch.save(
        majority_elements.groupBy("clique").agg(
            F.collect_list("element").alias("consensus")
        )
    )
    overlap_margin = 2 * F.size(F.array_intersect("elements", "consensus")).cast(
        "long"
    ) - F.size("consensus")
    is_clique_member = overlap_margin * (
        threshold.numerator + threshold.denominator
    ) >= 2 * threshold.numerator * F.col("size")
    return scratch.save(
        rows.join(consensus, "clique")
        .filter(is_clique_member)
        .select("set_id", "doc_id", "copies", "clique")
    )


def _replicate_rows_to_tiles(
    matrix: DataFrame, members: DataFrame, strip_rows: int
) -> DataFrame:
    """Replicate each row to every tile of its strip, in each of its blocks.

    A block's largest clique gets dedicated inner strips, which are paired with the outer strips but not each other.
    """

    def count_strips(rows: Column, entries: Column) -> Column:
        return F.ceil(F.greatest(rows / strip_rows, entries / STRIP_ENTRIES))

    clique_sizes = members.groupBy("block", "clique").agg(
        F.count("*").alias("rows"), F.sum("size").alias("entries")
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("rows", "entries", "clique"))
    )
    inner_rows, inner_entries = (
        F.coalesce(largest_clique[name], F.lit(0)) for name in ("rows", "entries")
    )
    blocks = clique_sizes.groupBy("block").agg(
        F.sum("rows").alias("all_rows"),
        largest_clique["clique"].alias("inner_clique"),
        count_strips(inner_rows, inner_entries).alias("inner_strips"),
        count_strips(
            F.sum("rows") - inner_rows, F.sum("entries") - inner_entries
        ).alias("outer_strips"),
    )
    assignment_sql = """IF(clique = inner_clique,
        struct(block, outer_strips + pmod(xxhash64(set_id), inner_strips) AS strip, outer_strips AS faces),
        struct(block, pmod(xxhash64(set_id), outer_strips) AS strip, outer_strips + inner_strips AS faces))"""
    strip_assignments = (
        members.join(
            _prepare_for_skew_join(blocks.filter("all_rows > 1 AND outer_strips > 0")),
            "block",
        )
        .groupBy("set_id", "clique")
        .agg(F.collect_list(F.expr(assignment_sql)).alias("places"))
    )
    return (
        matrix.join(strip_assignments, "set_id")
        .select("*", F.inline("places"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("faces") - 1)))
        .selectExpr(
            *("block", "strip", "set_id", "doc_id", "copies", "elements"),
            "least(strip, facing) AS left_strip",
            "greatest(strip, facing) AS right_strip",
            "coalesce(clique, set_id) AS clique",
            "filter(places.block, other -> other < block) AS earlier_blocks",
        )
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each matched row, return its number of matching documents and the smallest id connected to it in the tile.

    Two rows may share several blocks. Their edge is counted only in the first, and edges within a clique are skipped.
    """
    strip, doc_ids, copies, clique = (
        tile[name].to_numpy() for name in ("strip", "doc_id", "copies", "clique")
    )
    elements = tile["elements"].combine_chunks()
    earlier_blocks = tile["earlier_blocks"].combine_chunks()
    left_strip = tile["left_strip"][0].as_py()
    right_strip = tile["right_strip"][0].as_py()
    left = np.flatnonzero(strip == left_strip)
    right = np.flatnonzero(strip == right_strip)

    sizes = pc.list_value_length(elements).to_numpy().astype(np.int64)
    overlap = overlap_counts(elements.take(left), elements.take(right))
    union = sizes[left, None] + sizes[right] - overlap
    is_match = (overlap * threshold.denominator >= union * threshold.numerator) & (
        clique[left, None] != clique[right]
    )
    if left_strip == right_strip:
        is_match &= left[:, None] < right
    if len(earlier_blocks.values):
        is_match &= (
            overlap_counts(earlier_blocks.take(left), earlier_blocks.take(right)) == 0
        )

    left_matches, right_matches = np.nonzero(is_match)
    src = np.concatenate([left[left_matches], right[right_matches]])
    dst = np.concatenate([right[right_matches], left[left_matches]])
    match_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    columns = {
        "set_id": tile["set_id"].to_numpy(),
        "doc_id": doc_ids,
        "other_id": _propagate_min_labels(doc_ids, src, dst),
        "links": match_counts,
    }
    return pa.table(
        {name: values[match_counts > 0] for name, values in columns.items()}
    )


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices, where each row lists its distinct nonzero columns."""
    (left_rows, left_columns), (right_rows, right_columns) = _sort_entries_by_column(
        left
    ), _sort_entries_by_column(right)
    column_starts = np.searchsorted(right_columns, left_columns, "left")
    column_nnz = np.searchsorted(right_columns, left_columns, "right") - column_starts

    is_sparse = column_nnz <= _SPARSE_COLUMN_THRESHOLD
    flat_indices = (
        np.repeat(left_rows[is_sparse] * len(right), column_nnz[is_sparse])
        + right_rows[concat_ranges(column_starts[is_sparse], column_nnz[is_sparse])]
    )
    counts = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_columns, _ = count_values(left_columns[~is_sparse])
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + _PANEL_COLUMNS]
        left_panel = _to_dense_panel(left_rows, left_columns, len(left), panel_columns)
        counts += (
            left_panel
            @ _to_dense_panel(right_rows, right_columns, len(right), panel_columns).T
        ).astype(np.int64)
    return counts


def _sort_entries_by_column(matrix: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    columns = matrix.flatten().to_numpy()
    order = np.argsort(columns)
    return pc.list_parent_indices(matrix).to_numpy()[order], columns[order]


def _to_dense_panel(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, panel_columns: np.ndarray
) -> np.ndarray:
    column_starts = np.searchsorted(columns, panel_columns, "left")
    column_nnz = np.searchsorted(columns, panel_columns, "right") - column_starts
    dense = np.zeros((n_rows, len(panel_columns)), np.float32)
    dense[
        rows[concat_ranges(column_starts, column_nnz)],
        np.repeat(np.arange(len(panel_columns)), column_nnz),
    ] = 1
    return dense


def _propagate_min_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels = labels.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels
