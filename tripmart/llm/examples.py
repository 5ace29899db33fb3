"""Training examples for the linear classifiers: a bounded sample of labelled rows, as sparse hashed features."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.literals import lookup
from tripmart.llm.batches import to_list_array, lengths_to_offsets, count_values
from tripmart.llm.columns import deterministic_uniform

MAX_LABELS = 256

Features = tuple[np.ndarray, np.ndarray]
Featurizer = Callable[[pa.Array], Iterator[Features]]


def to_normalized_features(buckets: np.ndarray) -> Features:
    """Return an L2-normalized sparse vector: distinct hash buckets and square roots of their relative frequencies."""
    indices, counts = count_values(buckets)
    return indices.astype(np.int32), np.sqrt(
        counts / max(len(buckets), 1), dtype=np.float32
    )


def approx_label_counts(df: DataFrame, key: str) -> dict[str, int]:
    """Estimate the distinct key count per ``label``. Raises ``ValueError`` for more than ``MAX_LABELS`` labels."""
    counts_df = (
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.approx_count_distinct(key).alias("keys"))
    )
    counts = dict(counts_df.filter("keys > 0").orderBy("label").take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier tells at most {MAX_LABELS} labels apart.")
    return counts


def sample_per_label(
    df: DataFrame, key: str, counts: dict[str, int], limit: int, seed: int
) -> DataFrame:
    """Randomly sample at most ``limit`` distinct (label, key) rows per label, adding their ``rank`` in the sample.

    A hash threshold downsamples each label before the shuffle, so the window ranks only slightly more rows than needed.
    """
    fractions = {label: 1.25 * limit / count for label, count in counts.items()}
    random_value = deterministic_uniform(seed, key)
    candidates = (
        df.select("label", key)
        .filter(random_value < F.expr(lookup("label", fractions)))
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy(random_value))
    )
    return ranked.filter(F.col("rank") <= limit)


def featurize_examples(sample: DataFrame, featurize: Featurizer) -> DataFrame:
    """Replace the text in (label, rank, text) rows with sparse feature ``indices`` and ``values``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = zip(*featurize(batch["text"]))
            offsets = lengths_to_offsets([len(row) for row in indices])
            features = [
                to_list_array(np.concatenate(arrays), offsets)
                for arrays in (indices, values)
            ]
            yield pa.record_batch(
                [batch["label"], batch["rank"], *features],
                ["label", "rank", "indices", "values"],
            )

    schema = "label string, rank int, indices array<int>, values array<float>"
    return sample.select("label", "rank", "text").mapInArrow(featurize_batches, schema)


def unpack_features(examples: pa.Table) -> list[Features]:
    """Return the sparse (indices, values) features of each row. Runs on executors."""
    offsets = lengths_to_offsets(pc.list_value_length(examples["indices"]).to_numpy())
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("indices", "values")
    )
    return [(indices[start:end], values[start:end]) for start, end in pairwise(offsets)]
