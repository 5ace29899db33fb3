"""Tests comparing exact statistics with NumPy, and approximate statistics with exact values."""

import math
import statistics

import numpy as np
import pytest

from tests.builders import make_df, rows, make_trip
from tests.comparison import assert_same_table, run_sql
from tripmart.operators.facts import build_facts
from tripmart.operators.profiling import (
    approx_distinct_counts,
    approx_price_quartiles,
    compute_column_profile,
)
from tripmart.operators.quantiles import describe, value_counts
from tripmart.queries import profiling, reports, sampling
from tripmart.queries.sql import build_expected_sql


@pytest.fixture(params=["larger_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_numeric_df(spark, *columns):
    return make_df(
        spark, list(zip(*columns)), dict.fromkeys("abc"[: len(columns)], "double")
    )


def make_facts_with_fares(spark, fares):
    return build_facts(
        make_df(spark, [make_trip(fare_amount=float(fare)) for fare in fares])
    )


def run_reference_query(name, data_dir):
    return run_sql(build_expected_sql(name), data_dir).to_pandas()


def assert_within_one_percent_of_rank(estimates, probabilities, observed):
    observed = np.sort(observed.dropna().astype(float))
    if not len(observed):
        assert estimates == [None] * len(probabilities)
        return
    for estimate, probability in zip(estimates, probabilities):
        min_rank = max(math.floor((probability - 0.01) * len(observed)), 1)
        max_rank = min(
            math.ceil((probability + 0.01) * len(observed)) + 1, len(observed)
        )
        assert observed[min_rank - 1] <= estimate <= observed[max_rank - 1]


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "wide": (rng.standard_cauchy(3000) * 100).tolist(),
        "narrow": (1e9 + rng.integers(0, 9, 500)).tolist(),
        None: [0.0] * 700 + rng.normal(size=301).tolist(),
    }
    records = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ]
    counts_df = value_counts(
        make_df(spark, records, {"name": "string", "x": "double"}), ["x"], ["name"]
    )
    stats_by_group = {
        name: stats for name, *stats in rows(describe(counts_df, ["name"]))
    }
    assert stats_by_group.keys() == groups.keys()
    for name, group in groups.items():
        moments = [len(group), sum(group), np.mean(group), np.std(group, ddof=1)]
        assert stats_by_group[name] == pytest.approx(
            [*moments, *np.percentile(group, [0, 25, 50, 75, 100])], rel=1e-9
        )


def test_describe_handles_all_null_single_value_and_constant_columns(spark):
    df = make_numeric_df(spark, [None] * 3, [0.1, None, None], [0.1] * 3)
    stats_df = describe(value_counts(df, df.columns), ["column_name"]).orderBy(
        "column_name"
    )
    expected = [(0, None, None, None), (1, 0.1, None, 0.1), (3, 0.1, 0.0, 0.1)]
    assert rows(stats_df, "value_count", "mean", "std", "p50") == expected


def test_approx_price_quartiles_are_within_rank_tolerance(spark, folder):
    trips_pdf = run_reference_query("uncleaned_trips", folder)
    trips_by_month = {"all": trips_pdf, **dict(list(trips_pdf.groupby("file_month")))}
    estimates = rows(profiling.approx_price_quartiles(spark, folder))
    assert len(estimates) == 9 * len(trips_by_month)
    for month, column, count, *quartiles in estimates:
        assert count == trips_by_month[month][column].count()
        assert_within_one_percent_of_rank(
            quartiles, (0.25, 0.5, 0.75), trips_by_month[month][column]
        )


def test_approx_tip_percentiles_are_within_rank_tolerance(spark, folder):
    tips_by_zone_year = dict(
        list(
            run_reference_query("facts", folder)
            .groupby(["pu_location_id", "year"])
            .tip_amount
        )
    )
    estimates = rows(reports.approx_tip_percentiles(spark, folder))
    assert len(estimates) == len(tips_by_zone_year)
    for zone, year, trip_count, *percentiles in estimates:
        assert trip_count == len(tips_by_zone_year[zone, year])
        assert_within_one_percent_of_rank(
            percentiles, (0.25, 0.5, 0.75, 0.9), tips_by_zone_year[zone, year]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    trips_pdf = run_reference_query("uncleaned_trips", folder)
    trips_by_year = dict(
        list(trips_pdf.groupby(trips_pdf.file_month.str[:4].astype(int)))
    )
    estimates = rows(profiling.approx_distinct_profile(spark, folder))
    assert len(estimates) == 19 * len(trips_by_year)
    for year, column, valid_count, distinct_count in estimates:
        assert valid_count == trips_by_year[year][column].count()
        assert distinct_count == pytest.approx(
            trips_by_year[year][column].nunique(), rel=0.05
        )


def test_sketches_handle_empty_and_all_null_input(spark):
    null_fares_df = make_df(spark, [make_trip(fare_amount=None)])
    quartiles_df = approx_price_quartiles(null_fares_df.limit(0), ["fare_amount"])
    assert rows(quartiles_df) == [("all", "fare_amount", 0, None, None, None)]
    assert (
        rows(
            approx_price_quartiles(null_fares_df, ["fare_amount"]), "value_count", "p50"
        )
        == [(0, None)] * 2
    )
    assert rows(approx_distinct_counts(null_fares_df, ["fare_amount"])) == [
        (2023, "fare_amount", 0, 0)
    ]


def test_approx_distinct_counts_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    df = spark.range(600_000).selectExpr(
        "'2023-01' AS file_month", "id DIV 2 AS a", "IF(id < 5, -0D, 0D) AS b"
    )
    estimates = dict(
        rows(approx_distinct_counts(df, ["a", "b"]), "column_name", "approx_distinct")
    )
    assert estimates == {"a": pytest.approx(300_000, rel=0.05), "b": 1}


def test_sampled_correlations_are_exact_when_sample_contains_all_rows(spark, folder):
    expected = run_sql(build_expected_sql("correlation_matrix"), folder)
    assert_same_table(sampling.sampled_correlation_matrix(spark, folder), expected)
