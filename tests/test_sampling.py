"""Tests for exact sizes, determinism and uniformity of samples and train/test splits."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import row_multiset, make_df, rows, values
from tests.comparison import assert_same_table, run_sql
from tripmart.operators.sampling import (
    SAMPLE_KEY,
    SamplingConfig,
    update_samples,
    sample_fraction,
    sample_n,
    train_test_split,
)
from tripmart.queries import sampling
from tripmart.queries.sql import build_expected_sql
from tripmart.sources.tables import read_trips

PER_FILE = SamplingConfig("test", per_file=True)
OVERALL = SamplingConfig("test")


def make_rows_by_file(spark, sizes):
    records = [
        (month, row_id) for month, size in sizes.items() for row_id in range(size)
    ]
    return make_df(spark, records, {"file_month": "string", "id": "bigint"})


def get_sample_sizes(sample) -> dict:
    assert Counter(values(sample.rows, "file_month")) == Counter(sample.sizes)
    return sample.sizes


def test_sample_n_per_file_is_capped_at_file_row_count(spark):
    sample = sample_n(
        make_rows_by_file(spark, {"a": 7, "b": 50, "c": 5000}), 50, PER_FILE
    )
    assert get_sample_sizes(sample) == {"a": 7, "b": 50, "c": 50}
    assert max(row_multiset(sample.rows).values()) == 1


def test_sample_fraction_rounds_size_half_to_even(spark):
    df = make_rows_by_file(spark, {"a": 1, "b": 2, "c": 10, "d": 14})
    assert get_sample_sizes(sample_fraction(df, 0.25, PER_FILE)) == {
        "a": 0,
        "b": 0,
        "c": 2,
        "d": 4,
    }
    assert row_multiset(sample_fraction(df, 1.5, PER_FILE).rows) == row_multiset(df)


def test_empty_input_or_zero_size_returns_no_rows(spark):
    assert sample_n(make_rows_by_file(spark, {}), 5, OVERALL).rows.count() == 0
    assert sample_n(make_rows_by_file(spark, {"a": 5}), 0, OVERALL).rows.count() == 0
    assert train_test_split(make_rows_by_file(spark, {}))[1:] == (0, 0)


@pytest.mark.parametrize("size", [40, 2500])
@pytest.mark.parametrize("per_file", [False, True])
def test_sample_n_selects_smallest_keys_regardless_of_partitioning(
    spark, size, per_file
):
    df = spark.range(6000).selectExpr(
        "'a' AS file_month", "IF(id < 2000, NULL, id DIV 3) AS amount"
    )
    keyed_rows = rows(train_test_split(df).rows, SAMPLE_KEY, "file_month", "amount")
    expected = Counter(row[1:] for row in sorted(keyed_rows)[:size])
    for partitioned_df in (df.coalesce(1), df.repartition(11)):
        assert (
            row_multiset(
                sample_n(
                    partitioned_df, size, SamplingConfig("split", per_file=per_file)
                ).rows
            )
            == expected
        )


def test_large_per_file_samples_have_exact_sizes(spark):
    df = spark.range(150_000).selectExpr("IF(id < 100, 'a', 'b') AS file_month", "id")
    assert get_sample_sizes(sample_fraction(df, 0.25, PER_FILE)) == {
        "a": 25,
        "b": 37_475,
    }


def test_different_seed_or_purpose_produces_independent_samples(spark):
    df = make_rows_by_file(spark, {"a": 2000})
    first, *others = (
        row_multiset(sample_n(df, 1000, config).rows)
        for config in (OVERALL, SamplingConfig("test", 7), SamplingConfig("other"))
    )
    assert [(first & other).total() for other in others] == pytest.approx(
        [500, 500], abs=60
    )


def test_duplicate_rows_are_sampled_independently(spark):
    pairs_df = spark.range(8000).selectExpr("id DIV 2 AS pair")
    times_sampled = Counter(
        row_multiset(sample_fraction(pairs_df, 0.5, OVERALL).rows).values()
    )
    assert times_sampled == pytest.approx({1: 2000, 2: 1000}, abs=130)


def test_sample_key_distinguishes_null_positions(spark):
    df = make_df(spark, [(None, 1), (1, None)], {"a": "bigint", "b": "bigint"})
    assert sample_n(df, 1, OVERALL).rows.count() == 1


def test_split_of_skewed_duplicates_is_proportional_and_spread_across_partitions(spark):
    df = spark.range(400_000).selectExpr("greatest(id, 379999) AS amount")
    split = train_test_split(df)
    assert (split.train.count(), split.test.count()) == (320_000, 80_000)
    assert split.test.filter("amount > 379999").count() == pytest.approx(4000, abs=250)
    assert (
        max(values(split.rows.groupBy(F.spark_partition_id()).count(), "count"))
        <= 200_000
    )


def test_non_unique_identity_columns_raise(spark):
    with pytest.raises(ValueError, match="tell all rows apart"):
        sample_n(
            make_rows_by_file(spark, {"a": 10}),
            5,
            SamplingConfig("test", identity=["file_month"]),
        )


@pytest.mark.parametrize("size", [20_000, 20_001])
def test_duplicate_ids_raise_instead_of_shrinking_sample(spark, size):
    df = spark.range(90_000).selectExpr("'a' AS file_month", "id DIV 7 AS id")
    with pytest.raises((ValueError, PySparkException), match="tell all rows apart"):
        sample_n(
            df, size, SamplingConfig("test", per_file=True, identity=["id"])
        ).rows.count()


@pytest.mark.parametrize(
    ("population", "test_size"), [(1, 1), (10, 2), (11, 3), (15, 3)]
)
def test_split_rounds_test_size_up(spark, population, test_size):
    df = make_rows_by_file(spark, {"a": population})
    split = train_test_split(df)
    assert split.test.count() == split.test_size == test_size
    assert row_multiset(split.train, *df.columns) + row_multiset(
        split.test, *df.columns
    ) == row_multiset(df)


def test_incremental_sample_matches_batch_sample_with_replayed_rows(spark):
    config = SamplingConfig("test", per_file=True, identity=["file_month", "id"])
    df = make_rows_by_file(spark, {"a": 900, "b": 12})
    sample_df = df.limit(0).selectExpr("*", f"0L AS {SAMPLE_KEY}")
    for predicate in ("id >= 500", "id < 5", "id >= 500", "id BETWEEN 5 AND 499"):
        batch_df = df.filter(predicate)
        sample_df = update_samples(
            sample_df, batch_df, Counter(values(batch_df, "file_month")), 20, config
        )
    assert row_multiset(sample_df, *df.columns) == row_multiset(
        sample_n(df, 20, config).rows
    )


def test_fraction_per_file_query_samples_quarter_of_source_rows(spark, awkward_dir):
    sample_df = sampling.sample_fraction_per_file(spark, awkward_dir).drop(
        "source_year"
    )
    trips_df = read_trips(spark, awkward_dir)
    assert row_multiset(sample_df) <= row_multiset(trips_df, *sample_df.columns)
    assert row_multiset(sample_df, "file_month") == Counter(
        {
            month: round(n / 4)
            for month, n in row_multiset(trips_df, "file_month").items()
        }
    )


def test_complete_rows_query_returns_all_complete_rows_of_small_input(
    spark, awkward_dir
):
    sample_df = sampling.sample_complete_rows(spark, awkward_dir)
    complete_rows = row_multiset(
        read_trips(spark, awkward_dir).dropna(subset=sample_df.columns[2:-1]),
        *sample_df.columns[:-1],
    )
    assert row_multiset(sample_df) == Counter(
        {(*row, complete_rows.total()): count for row, count in complete_rows.items()}
    )


def test_monthly_samples_query_converts_prices_for_all_rows_of_small_files(
    spark, awkward_dir
):
    expected = run_sql(build_expected_sql("convert_prices_mxn"), awkward_dir)
    assert_same_table(
        sampling.monthly_samples_mxn(spark, awkward_dir).select(expected.column_names),
        expected,
    )
