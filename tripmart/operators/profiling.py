"""Profile raw trips: shape, missing values, statistics and cardinality. Only nulls count as missing."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripmart.functions.literals import is_in, literal, quoted
from tripmart.functions.numeric import percent, round_half_even
from tripmart.functions.times import year_from_label
from tripmart.operators.quantiles import (
    QUARTILES,
    describe,
    table_value_counts,
    value_counts,
)
from tripmart.schemas import NUMERIC_COLUMNS, PICKUP, PRICE_COLUMNS, TRIP_COLUMNS
from tripmart.sources.files import create_small_dataframe
from tripmart.workspace import materialize

# A quantile sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
# Distinct counts are exact up to 2 ** 14 values; above that, the standard error is below 1%.
DISTINCT_SKETCH_BITS = 14
_TASKS_PER_PARTIAL_MERGE = 500
_BITS_PER_PATTERN = 30

_NULL_PCT = round_half_even(percent("null_count", "row_count"), 2)
STATISTICS = ("mean", "std", "min", *QUARTILES, "max")
PRICE_STATISTICS_TYPE = f"map<string, struct<count: bigint, {', '.join(f'{name}: double' for name in STATISTICS)}>>"


def aggregate_per_column(
    grouped: GroupedData, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply the same aggregates to multiple columns in one pass, returning a row per group and ``column_name``.

    ``{0}`` is the column placeholder in each aggregate expression.
    """
    fields = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    structs = ", ".join(
        f"struct({literal(name)} AS column_name, {fields.format(quoted(name))})"
        for name in columns
    )
    return (
        grouped.agg(F.expr(f"array({structs}) AS entries"))
        .selectExpr("*", "inline(entries)")
        .drop("entries")
    )


def build_file_inventory(trips_df: DataFrame) -> DataFrame:
    """Return each landed file's row count, pickup time range and number of pickups outside its ``source_year``."""
    return trips_df.groupBy("file_month", "source_year").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"min({PICKUP}) AS first_pickup"),
        F.expr(f"max({PICKUP}) AS last_pickup"),
        F.expr(f"count_if(year({PICKUP}) <> source_year) AS other_year_rows"),
    )


def compute_null_rates(
    trips_df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Compute the null count and percentage (to 2 decimal places) per file and column, along with the file's shape."""
    counts_df = aggregate_per_column(
        trips_df.groupBy("file_month"),
        columns,
        row_count="count(*)",
        null_count="count(*) - count({0})",
    )
    return counts_df.selectExpr(
        "file_month",
        "column_name",
        "row_count",
        f"{len(columns)} AS column_count",
        "null_count",
        f"{_NULL_PCT} AS null_pct",
    )


def compute_price_statistics(
    trips_df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per file and price column."""
    return describe(
        value_counts(trips_df, columns, ["file_month"]), ["file_month", "column_name"]
    ).drop("sum")


def compute_file_profiles(
    trips_df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return the ``compute_null_rates`` and ``compute_price_statistics`` metrics as one row per file.

    Metrics are maps keyed by column name. The ``price_statistics`` column is rounded to 4 decimal places and
    ``exact_statistics`` is unrounded. Only one scan is needed: each row's nulls are encoded as a bitmask, with one bit
    per column, and counted alongside the price values.
    """
    column_chunks = [
        columns[start : start + _BITS_PER_PATTERN]
        for start in range(0, len(columns), _BITS_PER_PATTERN)
    ]
    columns_by_mask = {
        f"_nulls_{index}": chunk for index, chunk in enumerate(column_chunks)
    }
    price_columns = [name for name in PRICE_COLUMNS if name in columns]

    def null_mask_expr(names: Sequence[str]) -> str:
        return " + ".join(
            f"IF({quoted(name)} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(names)
        )

    flagged_df = trips_df.selectExpr(
        "*",
        *(
            f"double({null_mask_expr(names)}) AS {alias}"
            for alias, names in columns_by_mask.items()
        ),
    )
    counts_df = materialize(
        value_counts(flagged_df, [*price_columns, *columns_by_mask], ["file_month"])
    )

    null_count_entries = ", ".join(
        f"{literal(name)}, sum(IF(column_name = '{alias}', getbit(int(value), {bit}) * count, 0))"
        for alias, names in columns_by_mask.items()
        for bit, name in enumerate(names)
    )
    null_rates_df = (
        counts_df.filter(is_in("column_name", columns_by_mask))
        .groupBy("file_month")
        .agg(
            F.expr(f"sum(count) DIV {len(columns_by_mask)} AS row_count"),
            F.expr(f"map({null_count_entries}) AS null_counts"),
        )
        .selectExpr(
            "*",
            f"transform_values(null_counts, (name, null_count) -> {_NULL_PCT}) AS null_pcts",
        )
    )
    entries_expr = f"array_sort(collect_list(struct(column_name, struct(value_count AS count, {', '.join(STATISTICS)}))))"
    rounded_fields = ", ".join(
        f"{round_half_even(f'exact.{name}', 4)} AS {name}" for name in STATISTICS
    )
    statistics_df = (
        describe(
            counts_df.filter(is_in("column_name", price_columns)),
            ["file_month", "column_name"],
        )
        .groupBy("file_month")
        .agg(F.expr(f"map_from_entries({entries_expr}) AS exact_statistics"))
        .selectExpr(
            "*",
            f"transform_values(exact_statistics, (name, exact) -> struct(exact.count AS count, {rounded_fields}))"
            " AS price_statistics",
        )
    )
    return null_rates_df.join(statistics_df, "file_month", "left")


def compute_column_profile(
    df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Compute exact valid, missing, distinct and unique counts per column, plus min, max and mean for numeric ones.

    Columns are unpivoted by data type, so values are compared without casting and each column is read once.
    """
    dtypes = dict(df.dtypes)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[dtypes[name]].append(name)

    def profile_columns(dtype: str, names: list[str]) -> DataFrame:
        is_numeric = dtype.startswith(
            ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
        )
        numeric_expr = "double(value)" if is_numeric else "double(NULL)"
        valid_count_expr = "sum(IF(value IS NULL, 0, count))"
        return (
            table_value_counts(df, names)
            .groupBy("column_name")
            .agg(
                F.expr(f"{valid_count_expr} AS valid_count"),
                F.expr("sum(IF(value IS NULL, count, 0)) AS missing_count"),
                F.expr("count(value) AS distinct_count"),
                F.expr("count_if(value IS NOT NULL AND count = 1) AS unique_count"),
                F.expr(f"min({numeric_expr}) AS min_value"),
                F.expr(f"max({numeric_expr}) AS max_value"),
                F.expr(
                    f"try_divide(sum({numeric_expr} * count), {valid_count_expr}) AS mean_value"
                ),
            )
        )

    return reduce(
        DataFrame.union,
        (profile_columns(dtype, names) for dtype, names in columns_by_type.items()),
    )


def compute_value_distribution(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the count, share and frequency rank of each value, including null, in each numeric column.

    Ranks are computed over the distinct counts (at most sqrt(2n) for n rows) and joined back, so no single
    task sorts all values of a column.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    counts_df = value_counts(numeric_df, columns).withColumnRenamed(
        "count", "row_count"
    )
    ranks_df = (
        counts_df.groupBy("column_name", "row_count")
        .count()
        .selectExpr(
            "column_name",
            "row_count",
            "sum(row_count * count) OVER (PARTITION BY column_name) AS total",
            "int(sum(count) OVER (PARTITION BY column_name ORDER BY row_count DESC) - count + 1) AS frequency_rank",
        )
    )
    return counts_df.join(ranks_df, ["column_name", "row_count"]).selectExpr(
        "column_name",
        "value",
        "row_count",
        f"{percent('row_count', 'total')} AS share_pct",
        "frequency_rank",
    )


def compute_quality_metrics(trips_df: DataFrame) -> DataFrame:
    """Return one row of key data quality metrics: negative fares, zero or null passenger counts, and the fare range."""
    return trips_df.selectExpr(
        "count(*) AS total_rows",
        "count_if(fare_amount < 0) AS negative_fares",
        "count_if(passenger_count = 0) AS zero_passengers",
        "count_if(passenger_count IS NULL) AS null_passengers",
        "min(fare_amount) AS min_fare",
        "max(fare_amount) AS max_fare",
    )


def approx_price_quartiles(
    trips_df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Estimate quartiles with KLL sketches in a single scan, per file and overall (as file ``all``)."""
    sketches_df = _build_partial_sketches(
        trips_df,
        "file_month",
        columns,
        f"kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_SIZE})",
    )
    placeholders_df = create_small_dataframe(
        trips_df.sparkSession,
        (("all", name, 0) for name in columns),
        dict(sketches_df.dtypes),
    )
    merged_df = (
        sketches_df.withColumn(
            "file_month", F.expr("explode(array(file_month, 'all'))")
        )
        .union(placeholders_df)
        .groupBy("file_month", "column_name")
        .agg(
            F.expr("sum(value_count) AS value_count"),
            F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
    )
    quartile_exprs = (
        f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, {literal(quantile)}), NULL) AS {name}"
        for name, quantile in QUARTILES.items()
    )
    return merged_df.selectExpr(
        "file_month", "column_name", "value_count", *quartile_exprs
    )


def approx_distinct_counts(
    trips_df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Estimate each column's distinct count per source year with Theta sketches."""
    hash_exprs = (
        f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
        for name in map(quoted, columns)
    )
    hashed_df = trips_df.selectExpr(
        f"{year_from_label('file_month')} AS source_year", *hash_exprs
    )
    sketches_df = _build_partial_sketches(
        hashed_df,
        "source_year",
        columns,
        f"theta_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS})",
    )
    return sketches_df.groupBy("source_year", "column_name").agg(
        F.expr("sum(value_count) AS valid_count"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})) AS approx_distinct"
        ),
    )


def _build_partial_sketches(
    df: DataFrame, group_key: str, columns: Sequence[str], sketch_expr: str
) -> DataFrame:
    """Build a sketch per key, column and bucket of input partitions, so no reducer merges sketches from every task."""
    bucketed_df = df.withColumn(
        "_tasks", F.expr(f"spark_partition_id() DIV {_TASKS_PER_PARTIAL_MERGE}")
    )
    return aggregate_per_column(
        bucketed_df.groupBy(group_key, "_tasks"),
        columns,
        value_count="count({0})",
        sketch=sketch_expr,
    ).drop("_tasks")
