"""Tests for the Jaccard join against a brute-force all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import row_multiset, make_df, rows
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    LONG_TEXT,
    brute_force_similar_pairs,
    make_corpus,
    generate_near_duplicates,
    shingles,
    reference_connected_components,
)
from tripmart.llm import queries, scratch, tiles
from tripmart.llm.components import label_components
from tripmart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tripmart.llm.tiles import overlap_counts

MATRICES = st.lists(st.sets(st.integers(-3, 12)), min_size=1, max_size=40)


def make_numbered_text(first: int, last: int) -> str:
    return " ".join(f"n{i}" for i in range(first, last + 1))


@settings(deadline=None)
@given(MATRICES, MATRICES)
def test_overlap_counts_match_set_intersection_sizes(left, right):
    actual = overlap_counts(
        *(pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right * 3))
    )
    np.testing.assert_array_equal(
        actual, [[len(x & y) for y in right * 3] for x in left]
    )


@pytest.mark.parametrize(
    ("width", "threshold", "strip_rows"), [(4, "0.85", 1024), (2, "0.6", 3)]
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, width, threshold, strip_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", strip_rows)
    texts = generate_near_duplicates(width, 25, 300, [f"w{i}" for i in range(30)])
    texts += [f"{make_numbered_text(1, 20)} {text}" for text in texts[:60]]
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    edges = brute_force_similar_pairs(shingle_sets, threshold)
    labels = reference_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    result_df = jaccard_join(
        make_corpus(spark, enumerate(texts)), width, float(threshold), strip_rows
    )
    assert sorted(rows(result_df)) == [
        (doc, len(shingle_sets[doc]), labels[doc], degrees[doc]) for doc in shingle_sets
    ]


def test_large_near_duplicate_cluster_is_resolved_without_matrix_multiplication(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "overlap_counts", None)
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", f"'{make_numbered_text(1, 60)} visitor' || id AS text"
    )
    assert row_multiset(jaccard_join(docs), "component_id", "n_links") == {
        (0, 4999): 5000
    }


def test_handles_edge_case_rows(spark):
    cases = [
        (None, (1, 0, 1, 0)),
        (" \t\n", (2, 0, 2, 0)),
        ("Short  ONE", (3, 1, -4, 1)),
        ("short\x0bone ", (-4, 1, -4, 1)),
        ("É", (5, 1, 5, 0)),
        ("é", (6, 1, 6, 0)),
        (make_numbered_text(1, 23), (7, 20, 7, 1)),
        (make_numbered_text(1, 20), (8, 17, 7, 1)),
        (make_numbered_text(31, 53), (9, 20, 9, 0)),
        (make_numbered_text(31, 49), (10, 16, 10, 0)),
        (LONG_TEXT, (2**62, 80_000, 11, 1)),
        (LONG_TEXT + " end", (11, 80_001, 11, 1)),
        *[("said twice", (12, 1, 12, 1))] * 2,
        ("said twice", (None, 1, None, 0)),
    ]
    docs = make_corpus(spark, [(expected[0], text) for text, expected in cases])
    assert row_multiset(jaccard_join(docs, 4, 0.85)) == Counter(
        expected for _, expected in cases
    )


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs = make_corpus(
        spark,
        [
            (3, make_numbered_text(1, 50)),
            (2, make_numbered_text(1, 48)),
            (5, None),
            (6, None),
            (None, make_numbered_text(1, 50)),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == Counter([(2,), (5,), (6,), (None,)])


def test_empty_input_produces_no_components(spark):
    assert rows(jaccard_join(make_corpus(spark, []))) == []


def test_labels_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((leaf, 900) for leaf in range(300, 700)), (7, 7)]
    nodes_df = spark.range(1000).toDF("doc_id")
    with scratch.Scratch(spark) as temp_tables:
        edges_df = make_df(
            spark, [*edges, (950, None)], {"doc_id": "bigint", "other_id": "bigint"}
        )
        assert dict(
            rows(label_components(nodes_df, edges_df, temp_tables))
        ) == reference_connected_components(range(1000), edges)


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_table(
        queries.jaccard_components(spark, data_dir),
        run_sql(queries.JACCARD_COMPONENTS_SQL, data_dir),
    )
