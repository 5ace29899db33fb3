"""Hierarchical language identification: predict the language family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs) over hashed character n-grams and select the class
with the most votes. An SVM trained on just two closely related languages uses all its weights to separate them, and
the number of SVMs scales with the family sizes rather than with the total number of languages.
"""

from collections.abc import Mapping
from itertools import combinations
from math import ceil, exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import whole_text, expand_struct
from tripmart.llm.examples import (
    Features,
    featurize_examples,
    approx_label_counts,
    sample_per_label,
    to_normalized_features,
    unpack_features,
)
from tripmart.sources.files import create_small_dataframe

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en is nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
}
FEATURE_BITS = 16
LONGEST_NGRAM = 4
# At 256 KB of weights per classifier, this caps the model sent to the executors at 128 MB.
MAX_CLASSIFIERS = 512

_SCORE_SCALE = 4.0
_MAX_EPOCHS = 30


class OneVsOneClassifier(NamedTuple):
    """Class labels and one weight row per class pair, bias last. A positive score favors the pair's first class."""

    candidates: list[str]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its minimum margin, which also breaks ties."""
        if len(self.candidates) == 1:
            return self.candidates[0], 1.0
        indices, values = features
        scores = (
            self.weights.take(indices, axis=1) @ values + self.weights[:, -1]
        ).tolist()
        margins = {candidate: [] for candidate in self.candidates}
        for (first, second), score in zip(combinations(self.candidates, 2), scores):
            margins[first].append(score)
            margins[second].append(-score)
        best_label = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return best_label, 1 / (1 + exp(-_SCORE_SCALE * min(margins[best_label])))


class LanguageModel(NamedTuple):
    """A family classifier and one language classifier per family."""

    family: OneVsOneClassifier
    language: dict[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and the product of the family and language confidences."""
        features = _extract_ngram_features(text)
        if not self.language or not len(features[0]):
            return UNDETERMINED, 0.0
        family, family_confidence = self.family.decide(features)
        language, confidence = self.language[family].decide(features)
        return language, family_confidence * confidence


def train_language_model(
    labeled_docs: DataFrame,
    examples_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 1.0,
    seed: int = 42,
) -> LanguageModel:
    """Train the SVMs, each in its own task, on at most ``examples_per_language`` distinct texts per ``lang``.

    Rows with no language or no letters are ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    training_df = labeled_docs.select(F.col("lang").alias("label"), "text").filter(
        F.col("text").rlike(r"\p{L}")
    )
    label_counts = approx_label_counts(training_df, "text")
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in label_counts:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    class_groups = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These languages need {len(class_pairs)} machines; group them into families of more even size."
        )
    sample = sample_per_label(
        training_df, "text", label_counts, examples_per_language, seed
    )
    examples = featurize_examples(
        sample, lambda texts: (_extract_ngram_features(text.as_py()) for text in texts)
    )
    svm_weights = iter(
        _fit_pairwise_svms(examples, class_pairs, examples_per_language, cost, seed)
        if class_pairs
        else ()
    )
    classifiers = [
        OneVsOneClassifier(
            list(classes),
            np.array([next(svm_weights) for _ in combinations(classes, 2)]),
        )
        for classes in class_groups
    ]
    return LanguageModel(
        classifiers[0], dict(zip(languages_by_family, classifiers[1:]))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), computed from the full text alone and without a shuffle.

    A text that is null or has no letters is ``und`` with score 0. An exact tie resolves to the alphabetically first
    language, with a score of at most 0.5. Duplicate rows get identical results. Empty input returns an empty result.
    """
    return expand_struct(docs, _predict_language(model), ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score is above ``min_score``, without adding columns."""
    return docs.filter(_predict_language(model)["score"] > min_score)


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(whole_text())


def _extract_ngram_features(text: str) -> Features:
    """Hash the n-grams of two or more characters into features, collapsing each run of non-letters to one separator."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[0], keep_mask[1:] = True, is_letter[1:] | is_letter[:-1]
    symbols = (code_points * is_letter)[keep_mask]
    hashes = (symbols + 1) * np.uint32(0x85EBCA6B)
    buckets = []
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] + symbols[length - 1 :]) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> (32 - FEATURE_BITS))
    return to_normalized_features(np.concatenate(buckets))


def _fit_pairwise_svms(
    examples: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    examples_per_class: int,
    cost: float,
    seed: int,
) -> list[np.ndarray]:
    """Fit one SVM per class pair.

    The languages in a class share its example quota, so a task's input does not grow with family size.
    """
    assignments = [
        (classifier_id, language, sign, ceil(examples_per_class / len(languages)))
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    schema = {"machine": "int", "label": "string", "sign": "int", "quota": "int"}
    assignments_df = F.broadcast(
        create_small_dataframe(examples.sparkSession, assignments, schema)
    )

    def fit(pair_examples: pa.Table) -> pa.Table:
        pair_examples = pair_examples.sort_by(
            [("label", "ascending"), ("rank", "ascending")]
        )
        weights = _fit_svm(
            unpack_features(pair_examples),
            pair_examples["sign"].to_pylist(),
            cost,
            seed,
        )
        return pa.table(
            {"machine": pair_examples["machine"][:1], "weights": [weights.tobytes()]}
        )

    grouped_examples = (
        examples.join(assignments_df, "label")
        .filter("rank <= quota")
        .groupBy("machine")
    )
    weight_rows = grouped_examples.applyInArrow(
        fit, "machine int, weights binary"
    ).collect()
    return [np.frombuffer(row.weights, np.float32) for row in sorted(weight_rows)]


def _fit_svm(
    examples: list[Features], signs: list[int], cost: float, seed: int
) -> np.ndarray:
    """Minimize the regularized hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            (indices, values), sign = examples[i], signs[i]
            margin_violation = 1 - sign * (float(weights.take(indices) @ values) + bias)
            # The squared norm is 2: 1 from the normalized example and 1 from the constant bias feature.
            step = min(max(duals[i] + margin_violation / 2, 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[indices] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return np.append(weights, np.float32(bias))
