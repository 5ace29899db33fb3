"""Five-stage pipeline from a raw corpus to packed training sequences, materializing the output between stages."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.exact_dedup import drop_exact_duplicates
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.language_id import filter_by_language_score, train_language_model
from tripmart.llm.mixing import MixtureConfig, mix_documents
from tripmart.llm.queries import (
    DOMAIN_WEIGHTS,
    train_quality_model,
    read_documents,
    pack_training_pieces,
)
from tripmart.sources.files import write_and_read_parquet
from tripmart.workspace import make_unique_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents that clearly match no known language.

    Null texts, texts without letters and exact ties are dropped. If no row is labelled, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id per connected component.

    Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target token share. Documents are never upsampled.

    The domain model is trained on ``labels`` in ``sf_dir``. A shortage of low-quality or toxic text does not cause
    clean text to be dropped. Documents without tokens are dropped; if there are no labels, all others are kept.
    """
    mixture = MixtureConfig(
        DOMAIN_WEIGHTS, max_rate=1.0, may_fall_short=("low_quality", "toxic")
    )
    return mix_documents(docs, train_quality_model(docs, sf_dir), mixture)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning the pieces with their token ids. A null text yields only the EOS token."""
    return pack_training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage processes the full text and returns an empty result for empty input. All stages except the last
    preserve their input columns, including any extra ones.
    """
    output_dir = make_unique_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_read_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs
