"""Tests for streaming jobs with restarts, late data and replayed micro-batches."""

import os
import shutil

import pytest

from tests.builders import (
    row_multiset,
    snapshot_data_files,
    make_df,
    rows,
    make_trip,
    values,
    write_table,
    zones,
)
from tripmart.operators.facts import cast_to_warehouse_types, build_facts
from tripmart.streaming import facts, profiles, revenue
from tripmart.streaming.arrivals import read_trip_stream, replay_table


class StreamHarness:
    """Manages the source and output directories of a file-based streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.arrivals = base_dir / "arrivals"
        self.folder = base_dir / "out"
        self.output_dir = str(self.folder)
        self.files = 0

    def deliver(self, *trips):
        self.files += 1
        return write_table(self.arrivals / f"{self.files}.parquet", trips)

    def stream(self):
        return read_trip_stream(self.spark, str(self.arrivals), files_per_batch=1)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.folder / "progress/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_facts_are_loaded_exactly_once_including_late_data(spark, feed):
    def run_stream():
        facts.load_facts(feed.stream(), feed.output_dir).awaitTermination()

    first_batch = [
        make_trip("2024-06-01 10:00:00"),
        make_trip(),
        make_trip(),
        make_trip(fare_amount=-1.0),
    ]
    second_batch = [make_trip(), make_trip("2022-01-01 10:00:00", file_month="2024-06")]
    feed.deliver(*first_batch)
    run_stream()
    feed.forget_last_commit()
    backdated_file = feed.deliver(*second_batch)
    os.utime(backdated_file, (10**9, 10**9))
    run_stream()
    run_stream()
    assert row_multiset(facts.read_facts(spark, feed.output_dir)) == row_multiset(
        cast_to_warehouse_types(build_facts(make_df(spark, first_batch + second_batch)))
    )


def test_late_rows_update_monthly_revenue_without_rewriting_other_year_partitions(
    spark, feed
):
    zones_df = zones(spark, (1, "East", "A"))

    def run_stream():
        revenue.track_revenue(
            feed.stream(), zones_df, feed.output_dir
        ).awaitTermination()

    feed.deliver(
        make_trip("2022-01-05 10:00:00"),
        make_trip("2022-01-05 10:00:00", pulocationid=9),
        make_trip("2024-06-01 10:00:00"),
    )
    run_stream()
    snapshot_2024 = snapshot_data_files(feed.folder / "revenue/year=2024")
    feed.deliver(
        make_trip(
            "2022-01-06 10:00:00",
            file_month="2024-07",
            pulocationid=9,
            fare_amount=0.995,
        )
    )
    run_stream()

    # Simulate a crash while overwriting the 2022 partition: the old file is deleted and the batch is uncommitted.
    feed.forget_last_commit()
    for path in (feed.folder / "revenue/year=2022").glob("part-*"):
        path.unlink()
    feed.deliver(make_trip(vendorid=9))
    run_stream()
    run_stream()

    expected = {
        (2022, 1, "East", 1, 10.0, 2.0),
        (2022, 1, None, 2, 11.0, 4.0),
        (2024, 6, "East", 1, 10.0, 2.0),
    }
    assert row_multiset(revenue.read_revenue(spark, feed.output_dir)) == dict.fromkeys(
        expected, 1
    )
    assert snapshot_data_files(feed.folder / "revenue/year=2024") == snapshot_2024


def test_profiles_and_samples_are_independent_of_batching_and_restarts(
    spark, feed, tmp_path
):
    feed.deliver(
        *(make_trip(fare_amount=float(fare)) for fare in range(8)),
        make_trip(file_month="2023-02", fare_amount=None),
    )
    profiles.track_file_profiles(
        feed.stream(), feed.output_dir, sample_size=5
    ).awaitTermination()
    feed.forget_last_commit()
    feed.deliver(*[make_trip(fare_amount=11.0, passenger_count=None)] * 2)
    for _ in range(2):
        profiles.track_file_profiles(
            feed.stream(), feed.output_dir, sample_size=5
        ).awaitTermination()
    assert sorted(rows(profiles.read_overview(spark, feed.output_dir))) == [
        ("2023-01", 10, 2, 0.0, 11.0, 5.0, 5),
        ("2023-02", 1, 0, None, None, None, 1),
    ]

    single_batch_dir = str(tmp_path / "at-once")
    profiles.track_file_profiles(
        read_trip_stream(spark, str(feed.arrivals)), single_batch_dir, sample_size=5
    ).awaitTermination()
    assert row_multiset(profiles.read_samples(spark, single_batch_dir)) == row_multiset(
        profiles.read_samples(spark, feed.output_dir)
    )


@pytest.mark.parametrize("files", [1, 5])
def test_replay_table_streams_all_rows_in_multiple_batches(spark, feed, files):
    for file_index in range(files):
        feed.deliver(
            *(
                make_trip(fare_amount=float(fare))
                for fare in range(file_index, 60, files)
            )
        )
    query = facts.load_facts(replay_table(spark, str(feed.arrivals)), feed.output_dir)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert sorted(
        values(facts.read_facts(spark, feed.output_dir), "int(fare_amount)")
    ) == list(range(60))


def test_facts_and_revenue_scan_each_batch_once_without_joining_trips(
    spark, feed, tmp_path
):
    feed.deliver(make_trip(), make_trip(file_month="2023-02"))
    facts_query = facts.load_facts(feed.stream(), feed.output_dir)
    revenue_query = revenue.track_revenue(
        feed.stream(), zones(spark, (1, "East", "A")), str(tmp_path / "revenue")
    )
    for query in (facts_query, revenue_query):
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == 2
        plan = query._jsq.explainInternal(False).partition("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1 and "Join" not in plan
