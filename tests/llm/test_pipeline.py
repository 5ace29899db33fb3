"""Tests for each pipeline stage on a synthetic corpus with targeted cases, and for a full run on an empty corpus."""

import random

import corpus_pipeline
from tests.builders import rows, values, write_table
from tests.llm.corpora import DOCUMENT_TYPES, make_corpus
from tripmart.sources.files import write_and_read_parquet

LABEL_TYPES = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def generate_text(syllables: str, num_words: int = 60, rng=random.Random(11)) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    english = "th ing er and of"
    french = "eau è que oi le"
    clean = [
        (
            (doc_id, generate_text(english), "en")
            if doc_id % 2
            else (doc_id, generate_text(french), "fr")
        )
        for doc_id in range(100)
    ]
    low_quality = [
        (doc_id, generate_text(english).replace(" ", "### "), "en")
        for doc_id in range(100, 200)
    ]
    non_alphabetic = [(200, None, None), (201, "", "en"), (202, "1 2 3", "fr")]
    duplicates = [(-1, *clean[1][1:]), clean[2], (203, clean[3][1] + " more", None)]
    docs = make_corpus(
        spark,
        [
            *clean,
            *low_quality,
            *non_alphabetic,
            *duplicates,
            (None, generate_text(french), "fr"),
        ],
    )
    write_table(
        tmp_path / "labels.parquet",
        [(n, int(n < 100), 0) for n in range(0, 200, 3)],
        LABEL_TYPES,
    )

    input_columns = docs.columns
    stage_ids = [set(values(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = write_and_read_parquet(
            stage(spark, docs, str(tmp_path)), str(tmp_path / name)
        )
        stage_ids.append(set(values(docs, "doc_id")))
    language_drops, exact_dups, near_dups, mixing_drops, packing_drops = (
        before - after for before, after in zip(stage_ids, stage_ids[1:])
    )
    assert (language_drops, exact_dups, near_dups, packing_drops) == (
        {200, 201, 202},
        {-1},
        {203},
        set(),
    )
    assert (
        len(mixing_drops & set(range(100, 200))) > 85
        and len(mixing_drops & set(range(100))) < 5
    )
    assert docs.count() == len(stage_ids[-1])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], DOCUMENT_TYPES)
    write_table(tmp_path / "labels.parquet", [], LABEL_TYPES)
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
