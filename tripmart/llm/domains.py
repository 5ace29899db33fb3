"""Predict a posterior over domains for each text, using softmax regression on discriminative words and suffixes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    to_list_array,
    hash_values,
    split_words,
    count_values,
    iter_text_batches,
)
from tripmart.llm.columns import select_id_and_text
from tripmart.llm.examples import (
    Features,
    featurize_examples,
    approx_label_counts,
    sample_per_label,
    unpack_features,
)

FEATURE_BITS = 30
FEATURES_PER_DOMAIN = 100

_TRAINING_STEPS = 1000
_REGULARIZATION_STRENGTH = 0.005
_MODEL_SCHEMA = "features array<int>, weights array<double>, bias array<double>"


class DomainModel(NamedTuple):
    """A fitted classifier: ordered domain names, sorted feature hashes, one weight row per feature, and biases."""

    domains: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and domain probabilities of each text. Runs on executors."""
        word_counts, logits = [], []
        for word_count, features in _extract_word_features(texts):
            word_counts.append(word_count)
            logits.append(_feature_indicators(self.features, features) @ self.weights)
        return np.array(word_counts), _softmax(np.array(logits) + self.bias)


def train_domain_model(
    docs: DataFrame, labels: DataFrame, examples_per_domain: int = 1000, seed: int = 42
) -> DomainModel:
    """Train on at most ``examples_per_domain`` documents for each domain in ``labels`` (doc_id, domain).

    Biases are corrected to match the class priors of the full label set. Duplicate labels count once, and labels with
    a null field or no matching document are ignored. If an id has several texts, the lexicographically largest is
    used. With no training examples, the model assigns every text to the single domain ``unlabelled``.
    """
    labelled_ids = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("domain").alias("label")
    )
    labelled_ids = labelled_ids.join(select_id_and_text(docs), "doc_id", "left_semi")
    counts = approx_label_counts(labelled_ids, "doc_id")
    if not counts:
        return DomainModel(
            ["unlabelled"], np.zeros(0, np.int32), np.zeros((0, 1)), np.zeros(1)
        )
    sample_ids = F.broadcast(
        sample_per_label(labelled_ids, "doc_id", counts, examples_per_domain, seed)
    )
    sample = (
        select_id_and_text(docs)
        .join(sample_ids, "doc_id")
        .groupBy("label", "rank")
        .agg(F.max("text").alias("text"))
    )

    def fit(examples: pa.Table) -> pa.Table:
        model = _fit_logistic_regression(
            examples.sort_by([("label", "ascending"), ("rank", "ascending")]), counts
        )
        return pa.table(
            {
                "features": [model.features],
                "weights": [model.weights.ravel()],
                "bias": [model.bias],
            }
        )

    examples = featurize_examples(
        sample,
        lambda texts: (features for _, features in _extract_word_features(texts)),
    )
    (model_row,) = examples.groupBy().applyInArrow(fit, _MODEL_SCHEMA).collect()
    features, weights, bias = map(np.array, model_row)
    return DomainModel(
        list(counts), features.astype(np.int32), weights.reshape(-1, len(counts)), bias
    )


def predict_domain_posterior(text: Column, model: DomainModel) -> Column:
    """Return a struct of ``n_tokens`` (the whitespace-delimited word count) and the ``posterior`` over domains."""

    @F.arrow_udf("n_tokens long, posterior array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        word_counts, posteriors = model.classify(texts)
        posterior_lists = to_list_array(
            posteriors.ravel(), np.arange(len(texts) + 1) * len(model.domains)
        )
        return pa.StructArray.from_arrays(
            [pa.array(word_counts), posterior_lists], ["n_tokens", "posterior"]
        )

    return classify(text)


def _extract_word_features(texts: pa.Array) -> Iterator[tuple[int, Features]]:
    for batch in iter_text_batches(texts):
        words = split_words(batch)
        hashes = np.stack(
            [
                hash_values(words.spellings),
                hash_values(word[-2:] + b" " for word in words.spellings),
            ],
            1,
        )
        buckets = (
            (hashes & ((1 << FEATURE_BITS) - 1))
            .astype(np.int32)
            .take(words.codes, axis=0)
        )
        for start, end in pairwise(words.offsets.tolist()):
            yield end - start, _to_binary_features(buckets[start:end].ravel())


def _to_binary_features(buckets: np.ndarray) -> Features:
    indices, _ = count_values(buckets)
    return indices, np.ones(len(indices), np.float32)


def _feature_indicators(selected_hashes: np.ndarray, features: Features) -> np.ndarray:
    indices, _ = features
    return np.searchsorted(indices, selected_hashes, "right") - np.searchsorted(
        indices, selected_hashes, "left"
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_logistic_regression(table: pa.Table, counts: dict[str, int]) -> DomainModel:
    """Minimize L2-regularized log loss with Nesterov accelerated gradient descent, scaling features by their scores."""
    examples = unpack_features(table)
    targets = table["label"].to_numpy()[:, None] == np.array(list(counts))
    features, scale = _select_features(examples, targets)
    design_matrix = np.array(
        [[*_feature_indicators(features, example) * scale, 1.0] for example in examples]
    )
    learning_rate = 1 / (
        np.linalg.norm(design_matrix.T @ design_matrix, 2) / 2
        + _REGULARIZATION_STRENGTH
    )
    weights = lookahead = np.zeros((design_matrix.shape[1], len(counts)))
    for step in range(_TRAINING_STEPS):
        gradient = (
            design_matrix.T @ (_softmax(design_matrix @ lookahead) - targets)
            + _REGULARIZATION_STRENGTH * lookahead
        )
        weights, prev_weights = lookahead - learning_rate * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    undersampling = np.array(list(counts.values())) / np.maximum(targets.sum(axis=0), 1)
    return DomainModel(
        list(counts),
        features,
        weights[:-1] * scale[:, None],
        weights[-1] + np.log(undersampling),
    )


def _select_features(
    examples: list[Features], targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most correlated with each domain, and score each by its maximum squared correlation."""
    features, codes = np.unique(
        np.concatenate([indices for indices, _ in examples]), return_inverse=True
    )
    example_ids = np.repeat(
        np.arange(len(examples)), [len(indices) for indices, _ in examples]
    )
    doc_freq = np.bincount(codes) / len(examples)
    scores = np.zeros(len(features))
    for in_domain in targets.T:
        covariance = (
            np.bincount(codes, in_domain[example_ids]) / len(examples)
            - doc_freq * in_domain.mean()
        )
        r_squared = covariance**2 / np.maximum(
            doc_freq * (1 - doc_freq) * in_domain.var(), 1e-12
        )
        top_indices = np.argsort(-r_squared, kind="stable")[:FEATURES_PER_DOMAIN]
        scores[top_indices] = np.maximum(scores[top_indices], r_squared[top_indices])
    return features[scores > 0], scores[scores > 0]
