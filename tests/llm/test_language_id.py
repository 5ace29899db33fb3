"""Tests for language identification on held-out texts."""

import random

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpora import make_corpus
from tripmart.llm import queries
from tripmart.llm.language_id import (
    OneVsOneClassifier,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

# Synthetic languages that reuse real language codes. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk ør en de ag",
    "sv": "sk ör en de ag",
    "no": "sk ær en de ag",
    "es": "la os que ra ción",
    "pt": "la os que ra ção",
    "zz": "жи шо ту мя",
}


def generate_text(language: str, num_words: int, rng=random.Random(5)) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (None, generate_text(language, 20), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    noise_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, generate_text("da", 20), None),
        *[labelled_rows[0]] * 200,
    ]
    return train_language_model(
        make_corpus(spark, labelled_rows + noise_rows), examples_per_language=40
    )


def test_trains_pairwise_classifiers_between_and_within_families(model):
    assert (model.family.candidates, len(model.family.weights)) == (
        ["germanic", "romance", "zz"],
        3,
    )
    assert [len(classifier.weights) for classifier in model.language.values()] == [
        3,
        1,
        0,
    ]


def test_distinguishes_closely_related_languages(spark, model):
    held_out_df = make_corpus(
        spark,
        [
            (None, generate_text(language, 20), language)
            for language in SYLLABLES
            for _ in range(20)
        ],
    )
    assert all(
        label == predicted
        for label, predicted in rows(
            identify_languages(held_out_df, model), "lang", "lang_pred"
        )
    )


def test_handles_edge_case_rows(spark, model):
    mostly_swedish = generate_text("es", 2000) + " " + generate_text("sv", 50_000)
    docs = make_corpus(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?! _"),
            (4, mostly_swedish),
            (4, mostly_swedish.upper()),
        ],
    )
    predictions_df = identify_languages(docs.withColumnRenamed("lang", "Score"), model)
    *undetermined, long_row, duplicate_row = sorted(
        rows(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert undetermined == [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    assert long_row == duplicate_row and long_row[1] == "sv" and 0.5 < long_row[2] <= 1
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (4,),
        (4,),
    ]


def test_tie_resolves_to_first_candidate():
    classifier = OneVsOneClassifier(["da", "sv"], np.zeros((1, 3), np.float32))
    assert classifier.decide((np.array([0]), np.array([1.0]))) == ("da", 0.5)


def test_handles_zero_or_one_training_language(spark):
    empty_df = make_corpus(spark, [])
    danish_df = make_corpus(spark, [(1, "ord", "da")])
    assert rows(
        identify_languages(danish_df, train_language_model(empty_df)),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert rows(
        identify_languages(danish_df, train_language_model(danish_df)),
        "lang_pred",
        "score",
    ) == [("da", 1.0)]
    assert rows(identify_languages(empty_df, train_language_model(danish_df))) == []


def test_query_is_accurate_on_held_out_split(spark, larger_data_dir):
    labels_df = queries.read_documents(spark, larger_data_dir).select("doc_id", "lang")
    predictions = (
        queries.predicted_languages(spark, larger_data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.97 and predictions.score.between(0, 1).all()
