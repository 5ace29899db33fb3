"""Lossless candidate pruning for Jaccard similarity joins, using only DataFrame operations.

If two sets have a similarity of at least t, their overlap is at least t times the size of either. Their sizes
therefore differ by a factor of at most 1 / t (size filter), and in any fixed element order, at least a fraction t of
each set lies at or after their first shared element (prefix filter; Bayardo, Ma and Srikant, 2007).
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.scratch import Scratch


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that pairs exactly at the threshold are not lost to rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row (set_id, doc_id, digest, size) per distinct non-empty set, with its row count as ``copies``."""
    representative = F.min(F.struct("doc_id", "set_id")).alias("first")
    grouped = (
        doc_sets.filter("size > 0")
        .groupBy("digest", "size")
        .agg(representative, F.count("*").alias("copies"))
    )
    return grouped.select("digest", "size", "first.*", "copies")


def build_duplicate_edges(doc_sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return an edge (doc_id, other_id) from each document to the representative document of its set."""
    return doc_sets.join(
        distinct_sets.select("digest", F.col("doc_id").alias("other_id")), "digest"
    ).select("doc_id", "other_id")


def build_candidate_blocks(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Assign sets (set_id, size, elements) to blocks so that every similar pair shares at least one block.

    Elements are ordered from rare to frequent, which keeps boilerplate from generating candidates. The blocking key
    combines a size bucket with a leader, the lowest set_id containing an element. Near-duplicates share the same few
    leaders across their elements, so they land in few blocks. Returns set_id, size, block and ``reach``, an upper
    bound on the overlap with any set first encountered in that block. Sets with too few shared elements are dropped.
    """
    postings = sets.select("set_id", "size", F.explode("elements").alias("element"))
    element_stats = postings.groupBy("element").agg(
        F.count("*").alias("frequency"), F.min("set_id").alias("leader")
    )
    shared_elements = scratch.save(element_stats.filter("frequency > 1"))
    element_counts = (
        postings.join(shared_elements, "element")
        .groupBy("set_id", "size", "frequency", "leader")
        .count()
    )

    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), F.desc("leader")
    )
    min_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    prefix_leaders = (
        element_counts.withColumn("reach", F.sum("count").over(suffix_window))
        .filter(F.col("reach") >= min_overlap)
        .groupBy("set_id", "size", "leader")
        .agg(F.max("reach").alias("reach"))
    )
    size_buckets = F.sequence(F.length(F.bin(min_overlap)), F.length(F.bin("size")))
    bucketed = prefix_leaders.withColumn("size_range", F.explode(size_buckets))
    return scratch.save(
        bucketed.select(
            "set_id", "size", F.xxhash64("leader", "size_range").alias("block"), "reach"
        )
    )
