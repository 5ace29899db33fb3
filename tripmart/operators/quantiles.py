"""Compute exact statistics and percentiles without buffering an entire group in one task.

Spark's ``percentile`` keeps all distinct values of a group in one in-memory buffer. This module counts values first,
which reduces amounts and distances to a small frequency table before the shuffle. That table is split into narrow
value buckets that are ranked independently, each offset by the cumulative count of the preceding buckets.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.literals import lookup, quoted
from tripmart.sources.files import create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Monotonic in the value. Buckets are about 1.6% wide, so fewer than 100,000 cover the full range of doubles.
_VALUE_BUCKET_EXPR = "coalesce(floor(signum(value) * log1p(abs(value)) * 64), 0)"


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each ``value``, including null, per group and ``column_name``. Columns must share a type."""
    unpivoted_df = df.selectExpr(
        *group_by,
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, value)",
    )
    # Round amounts differ only in their high bits and collide in Spark's first-level hash table; the hash key spreads them.
    counts_df = unpivoted_df.groupBy(
        F.hash("value", "position"), *group_by, "position", "value"
    ).count()
    column_name_expr = lookup("position", dict(enumerate(columns)))
    # A non-nullable column_name avoids an inferred IS NOT NULL filter, so two consumers can still share one scan.
    return counts_df.selectExpr(
        *group_by, f"nvl({column_name_expr}, '') AS column_name", "value", "count"
    )


def table_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ungrouped ``value_counts`` plus a zero-count row per column, so all columns appear even for an empty table."""
    counts_df = value_counts(df, columns)
    return counts_df.union(
        create_small_dataframe(
            df.sparkSession,
            ((name, None, 0) for name in columns),
            dict(counts_df.dtypes),
        )
    )


def describe(
    counts_df: DataFrame,
    group_by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute value_count, sum, mean, std, min, percentiles and max per group from (``value``, ``count``) rows.

    A value's count may span multiple rows. Nulls are ignored, but an all-null group still gets a row. Percentiles
    are linearly interpolated at position quantile * (n - 1); the interpolation is exact for integers and decimals.
    """
    cumulative_df = _add_cumulative_counts(counts_df, group_by)
    positions = {
        name: f"({Decimal(str(quantile)):f} * (total - 1))"
        for name, quantile in quantiles.items()
    }
    bound_exprs = (
        F.expr(
            f"min(value) FILTER (WHERE up_to > {round_fn}({position})) AS {name}_{round_fn}"
        )
        for name, position in positions.items()
        for round_fn in ("floor", "ceil")
    )
    summary_df = cumulative_df.groupBy("keys").agg(
        F.expr("max(total) AS total"),
        F.expr("sum(value * weight) AS sum"),
        F.expr("max(mean) AS mean"),
        F.expr("sum(weight * (value - mean) * (value - mean)) AS squares"),
        F.expr("min(value) AS min"),
        F.expr("max(value) AS max"),
        *bound_exprs,
    )
    return summary_df.selectExpr(
        "keys.*",
        "total AS value_count",
        "sum",
        "IF(min = max, double(min), mean) AS mean",
        "CASE WHEN total < 2 THEN NULL WHEN min = max THEN 0D ELSE sqrt(squares / (total - 1)) END AS std",
        "min",
        *(
            f"{_interpolation_expr(f'{name}_floor', f'{name}_ceil', position)} AS {name}"
            for name, position in positions.items()
        ),
        "max",
    )


def _add_cumulative_counts(counts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add each distinct value's cumulative count (``up_to``) and its group's ``total`` and ``mean``."""
    # Wrap the grouping keys in a struct to make the join below null-safe.
    bucketed_df = counts_df.selectExpr(
        f"struct({', '.join(group_by)}) AS keys",
        f"{_VALUE_BUCKET_EXPR} AS band",
        "value",
        "IF(value IS NULL, 0, count) AS weight",
    )
    bucket_totals_df = bucketed_df.groupBy("keys", "band").agg(
        F.expr("sum(weight) AS size"), F.expr("sum(double(value) * weight) AS amount")
    )
    bucket_offsets_df = bucket_totals_df.selectExpr(
        "keys",
        "band",
        "sum(size) OVER (PARTITION BY keys ORDER BY band) - size AS below",
        "sum(size) OVER (PARTITION BY keys) AS total",
        "try_divide(sum(amount) OVER (PARTITION BY keys), sum(size) OVER (PARTITION BY keys)) AS mean",
    )
    bucket_window = Window.partitionBy("keys", "band").orderBy("value")
    running_counts_df = bucketed_df.withColumn(
        "in_band", F.sum("weight").over(bucket_window)
    )
    return running_counts_df.join(bucket_offsets_df, ["keys", "band"]).selectExpr(
        "*", "below + in_band AS up_to"
    )


def _interpolation_expr(lower: str, upper: str, position: str) -> str:
    fraction = f"({position} % 1)"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
