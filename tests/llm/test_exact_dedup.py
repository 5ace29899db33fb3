"""Tests for streaming deduplication across batches, restarts and digest collisions."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import row_multiset, rows, write_table
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import DOCUMENT_TYPES, LONG_TEXT, make_corpus
from tripmart.llm import exact_dedup, queries
from tripmart.llm.exact_dedup import (
    drop_exact_duplicates,
    start_dedup_stream,
    read_dedup_decisions,
)


class DedupStreamHarness:
    """Writes documents to a source directory, runs the deduplication stream and reads its output."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = base_dir / "new documents"
        self.output = base_dir / "out"

    def deliver(self, name, *docs, **options):
        write_table(self.source / f"{name}.parquet", docs, DOCUMENT_TYPES)
        query = start_dedup_stream(
            self.spark, str(self.source), str(self.output), **options
        )
        query.awaitTermination()
        return query

    def decisions(self):
        return row_multiset(
            read_dedup_decisions(self.spark, str(self.output)),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )


@pytest.fixture
def feed(spark, tmp_path):
    return DedupStreamHarness(spark, tmp_path)


def test_state_survives_restart_and_batch_replay_is_idempotent(feed):
    first_query = feed.deliver("b", (5, "same"), (2, "same"), (3, "Same"))
    (state,) = first_query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 2 and any(
        name.startswith("rocksdb") for name in state["customMetrics"]
    )
    for commit in (feed.output / "progress/commits").iterdir():
        commit.unlink()
    feed.deliver("a", (9, "same"), (1, "Same"), (4, "same "))
    expected = [
        (2, 9, 3, False),
        (5, 9, 3, False),
        (9, 9, 3, True),
        (1, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
    ]
    assert feed.decisions() == Counter(expected)
    hits_df = feed.spark.read.parquet(str(feed.output / "ledger")).dropna(
        subset="hit_id"
    )
    assert dict(rows(hits_df, "doc_id", "hit_id")) == {5: 2, 9: 2, 1: 3}


def test_resolves_digest_collisions_by_comparing_bytes(feed):
    weak_digest_options = {
        "digest": lambda text: F.length(text).cast("string").cast("binary")
    }
    feed.deliver("a", (1, "one"), (2, "two"), (3, "one"), **weak_digest_options)
    feed.deliver("b", (4, "two"), (5, "six"), **weak_digest_options)
    expected = [
        (1, 3, 2, False),
        (3, 3, 2, True),
        (2, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    assert feed.decisions() == Counter(expected)


def test_verifies_digest_hits_when_file_listing_limit_is_exceeded(feed, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_LISTED_FILES", 1)
    for doc_id in (1, 2):
        write_table(
            feed.source / f"{doc_id}.parquet", [(doc_id, "same")], DOCUMENT_TYPES
        )
    feed.deliver(
        "3", (3, "same"), (4, "other"), digest=lambda text: F.lit(b"one digest")
    )
    assert feed.decisions() == Counter(
        [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True)]
    )
    hits_df = feed.spark.read.parquet(str(feed.output / "ledger")).dropna(
        subset="hit_id"
    )
    assert dict(rows(hits_df, "doc_id", "hit_id")) == {2: 1, 3: 1, 4: 1}


def test_stream_fails_when_matched_source_file_is_missing(feed):
    feed.deliver("a", (1, "text"))
    (feed.source / "a.parquet").unlink()
    with pytest.raises(StreamingQueryException, match="no longer in"):
        feed.deliver("b", (2, "text"))


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    expected = [
        (2, None),
        (4, LONG_TEXT),
        (5, LONG_TEXT + "."),
        (6, "twice"),
        (-7, "no id"),
        (None, "alone"),
    ]
    docs = make_corpus(
        spark, [*expected, (1, ""), (3, LONG_TEXT), (6, "twice"), (None, "no id")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df, "doc_id", "text"
    ) == Counter(expected)
    assert rows(drop_exact_duplicates(make_corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_table(
        queries.exact_copies(spark, data_dir),
        run_sql(queries.EXACT_DUPLICATES_SQL, data_dir),
    )
