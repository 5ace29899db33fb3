"""Exact-size uniform sampling and train/test splits that are deterministic regardless of input partitioning.

Each row is assigned a pseudo-random ``draw_key``, and a sample of size k consists of the rows with the k smallest
keys (bottom-k sampling). Keys are uniformly distributed, so the k-th smallest falls in a narrow, predictable range.
Only the keys in that range are sorted, and the sample is then selected with a simple filter.

The key is a hash of the seed and the row's ``identity`` columns, so only candidate rows need to be shuffled.
Without identity columns, a row is identified by its content hash and its index among duplicates, so that duplicate
rows are sampled independently.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.hashing import row_hash
from tripmart.functions.literals import literal, lookup, quoted
from tripmart.session import get_small_scan_settings, using
from tripmart.workspace import broadcast_if_small, materialize

SEED = 42
SAMPLE_KEY = "draw_key"

_KEY_RANGE = 2**62
# Per-file samples up to this size rank their candidates directly, one file per task.
_MAX_RANKED_IN_ONE_TASK = 20_000
# Duplicate rows are numbered in blocks of this size to spread large groups across tasks.
_COPIES_PER_BLOCK = 50_000
# Below this sampling fraction, rows are prefiltered by fingerprint.
_PREFILTER_FRACTION_THRESHOLD = 0.1
_MAX_COPIES_CHECKED_INDIVIDUALLY = 64
_MAX_BROADCAST_FINGERPRINTS = 5_000_000
_INEXACT_SAMPLE_MESSAGE = "No key separates a draw of the exact size. Do the identity columns tell all rows apart?"


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling options. Samples with a different ``purpose`` are independent, even with the same seed."""

    purpose: str
    seed: int = SEED
    per_file: bool = False
    identity: Sequence[str] = ()

    @property
    def stratum(self) -> str:
        """SQL expression to stratify by. Its cardinality is bounded by the number of months."""
        return "file_month" if self.per_file else "'all'"

    def key(self, *exprs: str) -> str:
        """Build a SQL expression for a uniformly distributed hash key below ``_KEY_RANGE``."""
        return f"shiftrightunsigned(xxhash64({literal(f'{self.seed}:{self.purpose}')}, {', '.join(exprs)}), 2)"


class Sample(NamedTuple):
    """Sampled rows, with the sample size and population size of each stratum."""

    rows: DataFrame
    sizes: dict[str, int]
    populations: dict[str, int]


class Split(NamedTuple):
    """All rows with their ``split`` and ``draw_key`` columns, plus the train and test set sizes."""

    rows: DataFrame
    train_size: int
    test_size: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("split = 'train'").drop("split")

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter("split = 'test'").drop("split")


def sample_n(
    df: DataFrame,
    size: int,
    config: SamplingConfig,
    populations: Mapping[str, int] | None = None,
) -> Sample:
    """Sample ``size`` rows per stratum without replacement, or all rows if there are fewer.

    Pass ``populations``, the row count of every stratum, to skip the counting pass.
    """
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows.")
    return _sample(df, lambda population: min(size, population), config, populations)


def sample_fraction(df: DataFrame, fraction: float, config: SamplingConfig) -> Sample:
    """Sample a fraction of the rows, rounding the size half to even. A fraction of 1 or more keeps all rows."""
    if fraction < 0:
        raise ValueError(f"A sample cannot have a fraction of {fraction}.")
    capped_fraction = min(Fraction(str(fraction)), 1)
    return _sample(df, lambda population: round(capped_fraction * population), config)


def train_test_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> Split:
    """Split into train and test sets, rounding the test size up. The keyed rows are checkpointed for reuse."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1, not {test_fraction}."
        )
    config = SamplingConfig("split", seed)
    with using(df.sparkSession, get_small_scan_settings(df.sparkSession)):
        keyed_df = materialize(_add_key_from_content(df, config))
    population = keyed_df.count()
    test_size = math.ceil(Fraction(str(test_fraction)) * population)
    is_test = _build_sample_predicate(
        keyed_df, {"all": test_size}, {"all": population}, config
    )
    return Split(
        keyed_df.selectExpr("*", f"IF({is_test}, 'test', 'train') AS split"),
        population - test_size,
        test_size,
    )


def update_samples(
    samples_df: DataFrame,
    incoming_df: DataFrame,
    populations: Mapping[str, int],
    size: int,
    config: SamplingConfig,
) -> DataFrame:
    """Merge new rows into per-file samples that include ``draw_key``. ``populations`` counts the new rows per file.

    The result matches running ``sample_n`` on all rows seen so far. Replayed rows are deduplicated.
    """
    upper_bound = _key_upper_bound_expr(
        dict.fromkeys(populations, size), populations, config
    )
    candidates_df = (
        _add_key_from_identity(incoming_df, config)
        .filter(f"{SAMPLE_KEY} <= {upper_bound}")
        .selectExpr(*samples_df.columns)
    )
    ranked_df = _rank_candidate_keys(samples_df.union(candidates_df), len(populations))
    return ranked_df.filter(f"_new AND _rank <= {size}").selectExpr(*samples_df.columns)


def _sample(
    df: DataFrame,
    size_fn: Callable[[int], int],
    config: SamplingConfig,
    populations: Mapping[str, int] | None = None,
) -> Sample:
    counts = (
        df.groupBy(F.expr(config.stratum)).count().collect()
        if populations is None
        else populations.items()
    )
    populations = {stratum: population for stratum, population in counts if population}
    sizes = {
        stratum: size_fn(population) for stratum, population in populations.items()
    }
    if sizes == populations:
        return Sample(df, sizes, populations)

    upper_bound = _key_upper_bound_expr(sizes, populations, config)
    if config.identity:
        keyed_df = _add_key_from_identity(df, config)
    elif sum(sizes.values()) < _PREFILTER_FRACTION_THRESHOLD * sum(
        populations.values()
    ):
        keyed_df = _add_key_from_content(
            _prefilter_candidates(df, upper_bound, config), config
        )
    else:
        keyed_df = _add_key_from_content(df, config)
    # The global upper bound filters out most rows before the per-stratum lookup is evaluated.
    max_upper_bound = max(
        _estimate_key_bounds(size, populations[stratum])[1]
        for stratum, size in sizes.items()
    )
    candidates_df = keyed_df.filter(
        f"{SAMPLE_KEY} <= {max_upper_bound} AND {SAMPLE_KEY} <= {upper_bound}"
    )

    if config.per_file and max(sizes.values()) <= _MAX_RANKED_IN_ONE_TASK:
        size = lookup("file_month", sizes)
        predicate = f"IF(_new AND _candidates >= {size}, _rank <= {size}, raise_error({literal(_INEXACT_SAMPLE_MESSAGE)}))"
        sampled_df = _rank_candidate_keys(candidates_df, len(sizes)).filter(predicate)
    else:
        candidates_df = materialize(candidates_df)
        sampled_df = candidates_df.filter(
            _build_sample_predicate(candidates_df, sizes, populations, config)
        )
    return Sample(sampled_df.selectExpr(*map(quoted, df.columns)), sizes, populations)


def _rank_candidate_keys(candidates_df: DataFrame, num_files: int) -> DataFrame:
    """Rank the distinct keys within each file. Each window is only slightly larger than the file's sample."""
    key_window = f"OVER (PARTITION BY file_month ORDER BY {SAMPLE_KEY})"
    return candidates_df.repartition(max(num_files, 1), "file_month").selectExpr(
        "*",
        f"dense_rank() {key_window} AS _rank",
        f"rank() {key_window} = row_number() {key_window} AS _new",
        "count(*) OVER (PARTITION BY file_month) AS _candidates",
    )


def _estimate_key_bounds(size: int, population: int) -> tuple[int, int]:
    """Bound the ``size``-th smallest key to within ten standard deviations (failure probability below 1e-20)."""
    margin = 10 * math.isqrt(size) + 60
    low = max(size - margin, 0)
    high = min(size + margin, population)
    return low * _KEY_RANGE // population, high * _KEY_RANGE // population


def _key_upper_bound_expr(
    sizes: Mapping[str, int], populations: Mapping[str, int], config: SamplingConfig
) -> str:
    """Build a SQL expression for the largest key that can be sampled in the row's stratum."""
    return lookup(
        config.stratum,
        {
            stratum: _estimate_key_bounds(size, populations[stratum])[1]
            for stratum, size in sizes.items()
        },
    )


def _build_sample_predicate(
    keyed_df: DataFrame,
    sizes: Mapping[str, int],
    populations: Mapping[str, int],
    config: SamplingConfig,
) -> str:
    """Build a SQL predicate that matches exactly the requested number of rows in each stratum."""
    key_bounds = {
        stratum: _estimate_key_bounds(size, populations[stratum])
        for stratum, size in sizes.items()
        if size
    }
    if not key_bounds:
        return "false"
    low, high = (
        lookup(
            config.stratum,
            {stratum: bounds[index] for stratum, bounds in key_bounds.items()},
        )
        for index in (0, 1)
    )
    # Keys below the lower bound are aggregated into one count before the shuffle, leaving about 20 * sqrt(size) keys.
    counts_df = (
        keyed_df.filter(f"{SAMPLE_KEY} <= {high}")
        .selectExpr(
            f"{config.stratum} AS stratum", f"greatest({SAMPLE_KEY}, {low}) AS key"
        )
        .groupBy("stratum", "key")
        .count()
    )
    ranked_df = counts_df.withColumn(
        "rank", F.sum("count").over(Window.partitionBy("stratum").orderBy("key"))
    )
    thresholds = dict(
        ranked_df.filter(f"rank = {lookup('stratum', sizes)}")
        .select("stratum", "key")
        .collect()
    )
    if thresholds.keys() != key_bounds.keys():
        raise ValueError(_INEXACT_SAMPLE_MESSAGE)
    return f"{SAMPLE_KEY} <= {lookup(config.stratum, thresholds)}"


def _add_key_from_identity(df: DataFrame, config: SamplingConfig) -> DataFrame:
    return df.withColumn(SAMPLE_KEY, F.expr(config.key(*map(quoted, config.identity))))


def _add_key_from_content(df: DataFrame, config: SamplingConfig) -> DataFrame:
    """Key rows by content hash and duplicate index, aggregating before the shuffle and re-expanding in blocks."""
    columns = [quoted(name) for name in df.columns]
    hashed_df = df.selectExpr(f"{row_hash(df.columns)} AS _fingerprint", "*")
    grouped_df = hashed_df.groupBy("_fingerprint", *columns).agg(
        F.expr("count(*) AS _copies")
    )
    overflow_blocks_df = (
        grouped_df.filter(f"_copies > {_COPIES_PER_BLOCK}")
        .selectExpr(
            "*",
            f"explode(sequence({_COPIES_PER_BLOCK + 1}L, _copies, {_COPIES_PER_BLOCK}L)) AS _start",
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_fingerprint", "_start"
        )
    )
    copy_index_expr = f"explode(sequence(_start, least(_start + {_COPIES_PER_BLOCK - 1}, _copies))) AS _copy"
    numbered_df = (
        grouped_df.selectExpr("*", "1L AS _start")
        .union(overflow_blocks_df)
        .selectExpr("*", copy_index_expr)
    )
    return numbered_df.selectExpr(
        *columns, f"{config.key('_fingerprint', '_copy')} AS {SAMPLE_KEY}"
    )


def _prefilter_candidates(
    df: DataFrame, upper_bound: str, config: SamplingConfig
) -> DataFrame:
    """Drop rows for which no copy can be sampled, shuffling 8-byte fingerprints instead of full rows."""
    hashed_df = df.selectExpr("*", f"{row_hash(df.columns)} AS _fingerprint")
    is_candidate = f"""CASE
        WHEN count = 1 THEN {config.key("_fingerprint", "1L")} <= ceiling
        WHEN count > {_MAX_COPIES_CHECKED_INDIVIDUALLY} THEN true
        ELSE exists(sequence(1L, count), copy -> {config.key("_fingerprint", "copy")} <= ceiling)
    END"""
    candidates_df = (
        hashed_df.groupBy("_fingerprint", F.expr(upper_bound).alias("ceiling"))
        .count()
        .filter(is_candidate)
    )
    fingerprints_df = broadcast_if_small(
        candidates_df.select("_fingerprint"), _MAX_BROADCAST_FINGERPRINTS
    )
    return hashed_df.join(fingerprints_df, "_fingerprint", "left_semi").drop(
        "_fingerprint"
    )
