"""Test spot signatures against a reference implementation, and matching against a brute-force pairwise comparison."""

import re
from collections import Counter

import pytest
import regex

from tests.builders import row_multiset, rows
from tests.llm.corpora import (
    LONG_TEXT,
    brute_force_similar_pairs,
    make_corpus,
    generate_near_duplicates,
    reference_connected_components,
)
from tripmart.llm.spot_signatures import (
    ANCHORS,
    SpotSignatureConfig,
    add_fingerprints,
    match_fingerprints,
)

WORDS = [*(f"w{i}" for i in range(12)), "the", "The", "of", "und,", "la"]


def reference_signatures(text, config=SpotSignatureConfig()) -> set:
    words = regex.split(r"[^\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word and word not in ANCHORS
    ]
    is_unanchored = all(
        next_pos == pos + 1
        for pos, next_pos in zip(content_positions, content_positions[1:])
    )
    signatures = set()
    for i, pos in enumerate(content_positions):
        if is_unanchored or i == 0 or content_positions[i - 1] != pos - 1:
            chain = content_positions[
                i
                + config.distance
                - 1 : i
                + config.distance * config.chain_length : config.distance
            ]
            signatures.add(
                (
                    words[pos - 1] if pos else None,
                    *(words[chain_pos] for chain_pos in chain),
                )
            )
    return signatures or ({text} if text else set())


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=3, distance=2)]
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, spots):
    texts = [
        None,
        "",
        "",
        "the of",
        "the of",
        "?!",
        "Élan  vital",
        LONG_TEXT,
        LONG_TEXT[:200_000],
    ]
    texts += sorted(generate_near_duplicates(1, 10, 60, WORDS))
    pairs = [(doc_id, *pair) for doc_id, pair in enumerate(zip(texts, texts[1:]))]
    docs_df = make_corpus(
        spark, pairs, {"doc_id": "bigint", "text": "string", "fingerprint": "string"}
    )
    result_df = add_fingerprints(docs_df, {"other": "fingerprint"}, spots)
    assert not re.search(
        "Python|Exchange hash",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = sorted(
        rows(result_df, "doc_id", "fingerprint", "other_fingerprint", "near_other")
    )
    assert len(actual) == len(pairs)
    for doc_id, fingerprint, other_fingerprint, similarity in actual:
        x, y = (reference_signatures(text, spots) for text in pairs[doc_id][1:])
        assert (
            len(fingerprint.split()),
            len(other_fingerprint.split()),
            fingerprint == other_fingerprint,
        ) == (len(x), len(y), x == y)
        assert similarity == (len(x & y) / len(x | y) if x | y else 1)


def test_clusters_match_brute_force_comparison(spark):
    texts = generate_near_duplicates(2, 25, 300, WORDS)
    signatures = {
        doc_id: reference_signatures(text) for doc_id, text in enumerate(texts)
    }
    labels = reference_connected_components(
        signatures, brute_force_similar_pairs(signatures, "0.8")
    )
    result_df = match_fingerprints(make_corpus(spark, enumerate(texts)))
    assert sorted(rows(result_df)) == [
        (doc_id, len(signatures[doc_id]), labels[doc_id]) for doc_id in signatures
    ]


def test_distinguishes_unanchored_texts_with_common_prefix(spark):
    items = [f"item{i}" for i in range(60)]
    word_lists = [
        items,
        [*items[:-1], "changed"],
        items[:2] + [f"other{i}" for i in range(58)],
    ]
    texts = [", ".join(words) for words in word_lists] + [
        "The price list: pears, plums",
        "The price list: nails, bolts",
    ]
    result_df = match_fingerprints(make_corpus(spark, enumerate(texts)))
    assert sorted(rows(result_df)) == [
        (0, 60, 0),
        (1, 60, 0),
        (2, 60, 2),
        (3, 4, 3),
        (4, 4, 4),
    ]


def test_match_fingerprints_handles_edge_cases(spark):
    four_chain_text = "the b c the d e the f g the h i"
    cases = [
        (None, (1, 0, 1)),
        ("", (2, 0, 2)),
        (four_chain_text, (4, 4, 3)),
        *[(four_chain_text + " the j k", (3, 5, 3))] * 2,
        (four_chain_text, (None, 4, None)),
        (LONG_TEXT, (5, 40_002, 5)),
        (LONG_TEXT + " end", (6, 40_003, 5)),
    ]
    docs_df = make_corpus(spark, [(expected[0], text) for text, expected in cases])
    assert row_multiset(match_fingerprints(docs_df)) == Counter(
        expected for _, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(add_fingerprints(make_corpus(spark, [])))
        == rows(match_fingerprints(make_corpus(spark, [])))
        == []
    )
