"""Tests for physical plan properties that affect query scalability, and for shared storage usage."""

import re
from unittest.mock import Mock

import pytest

from tests.builders import make_trip, values, write_table, zones
from tripmart import workspace
from tripmart.cli import get_queries_by_name
from tripmart.session import using
from tripmart.sources.landing import write_monthly_files

QUERIES = get_queries_by_name()


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial plan replaced by AQE."""
    with using(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .rpartition("== Initial Plan ==")[0]
        )


def find_trip_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "raw_trips" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_profile",
        "approx_price_quartiles",
        "borough_year_over_year",
        "cleaning_retention",
        "cleaning_rule_failures",
        "column_value_distribution",
        "foreign_key_violations",
        "monthly_revenue_mxn",
        "profile_price_statistics",
        "repeated_trip_audit",
        "value_medians",
    ],
)
def test_scans_trips_once_without_python_udfs_or_nested_loop_joins(
    spark, data_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert len(find_trip_scans(plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_reports_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    (scan,) = find_trip_scans(
        get_executed_plan(QUERIES["top_zones_by_revenue"](spark, data_dir))
    )
    assert "LessThanOrEqual(fare_amount,500.0)" in scan
    assert "total_amount" not in scan and "store_and_fwd_flag" not in scan


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, limit, join):
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            workspace.broadcast_if_small(spark.range(10), limit), "id"
        )
        assert join in get_executed_plan(joined_df) and joined_df.count() == 10


def test_restores_session_config_after_exception(spark):
    with pytest.raises(ZeroDivisionError), using(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        workspace.make_unique_path(spark, "test") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.make_unique_path(mock_spark, "test")


def test_exploration_skips_only_top_zones_when_zone_lookup_is_missing(spark, tmp_path):
    write_table(tmp_path / "raw_trips.parquet", [make_trip()])
    figures = set(values(QUERIES["explore_raw_trips"](spark, str(tmp_path)), "figure"))
    assert figures == {"histogram", "median", "heatmap", "trend", "correlation"}


@pytest.mark.parametrize("name", ["enrich_trip_zones"])
def test_csv_zone_lookup_is_broadcast_in_initial_plan(spark, tmp_path, name):
    write_table(tmp_path / "raw_trips.parquet", [make_trip()])
    (tmp_path / "zone_lookup.csv").write_text(
        "".join(f"{zone},East,Zone {zone},Core\n" for zone in range(600))
    )
    plan = (
        QUERIES[name](spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == plan.count("functions=[partial_")


@pytest.mark.parametrize("name", ["repeated_trip_audit", "approx_tip_percentiles"])
def test_trip_aggregation_uses_hash_aggregate_to_avoid_sort_fallback(
    spark, data_dir, name
):
    plan = (
        QUERIES[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert re.findall(r"\w+Aggregate", plan)[-2:] == ["HashAggregate"] * 2


@pytest.mark.parametrize(("session_limit", "most_rows"), [("1g", 4), ("8m", 2)])
def test_partitioned_write_limits_input_size_per_task(
    spark, tmp_path, session_limit, most_rows
):
    # Spark counts each of these files as 4 MB (spark.sql.files.openCostInBytes).
    for i in range(12):
        write_table(tmp_path / "trips" / f"{i}.parquet", [make_trip()])
    with using(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": session_limit,
        },
    ):
        write_monthly_files(
            spark.read.parquet(str(tmp_path / "trips")), str(tmp_path / "raw")
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == session_limit
    rows_per_file = values(
        spark.read.parquet(str(tmp_path / "raw"))
        .groupBy("_metadata.file_path")
        .count(),
        "count",
    )
    assert (sum(rows_per_file), max(rows_per_file)) == (12, most_rows)
