"""Trip validation rules, cleaning, and retention and rule failure metrics."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.literals import is_in
from tripmart.functions.numeric import Bounds, percent, is_not_null_or_nan, in_range
from tripmart.functions.times import YearRange, in_year_range, duration_in_range
from tripmart.operators.derived import add_derived_columns
from tripmart.schemas import CLEAN_TRIP_TYPES, DROPOFF, PICKUP
from tripmart.sources.layouts import nan_to_null


@dataclass(frozen=True)
class TripRules:
    """Inclusive bounds for valid trips. A null or NaN fails every rule that references it."""

    fare: Bounds = (0.0, 500.0)
    distance: Bounds = (0.001, 200.0)
    duration: Bounds = (1.0, 300.0)
    years: YearRange = (2022, 2024)
    zones: Bounds = (1, 265)
    rate_codes: Bounds = (1, 6)
    payment_types: Bounds = (1, 6)
    vendors: tuple[int, ...] = (1, 2)

    def cleaning(self) -> dict[str, str]:
        """Return the SQL conditions a clean trip must meet, keyed by rule name."""
        not_null_checks = (
            f"{name} IS NOT NULL"
            for name in ("pulocationid", "dolocationid", "payment_type")
        )
        return {
            "fare": in_range("fare_amount", self.fare),
            "passengers": f"passenger_count > 0 AND {is_not_null_or_nan('passenger_count')}",
            "distance": in_range("trip_distance", self.distance),
            "duration": duration_in_range(PICKUP, DROPOFF, self.duration),
            "year": in_year_range(PICKUP, self.years),
            "required": all_of(
                [
                    is_not_null_or_nan("tip_amount"),
                    is_not_null_or_nan("ratecodeid"),
                    *not_null_checks,
                ]
            ),
        }

    def keys(self) -> dict[str, str]:
        """Return the foreign key conditions for loading a clean trip into the warehouse, keyed by rule name."""
        return {
            "pickup_zone": in_range("pulocationid", self.zones),
            "dropoff_zone": in_range("dolocationid", self.zones),
            "rate_code": in_range("ratecodeid", self.rate_codes),
            "payment": in_range("payment_type", self.payment_types),
            "vendor": is_in("vendorid", self.vendors),
        }

    def is_clean(self) -> str:
        """Combine all cleaning rules into one SQL condition."""
        return all_of(self.cleaning().values())

    def has_valid_keys(self) -> str:
        """Combine all foreign key rules into one SQL condition."""
        return all_of(self.keys().values())


DEFAULT_RULES = TripRules()


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions)


def clean_trips(trips_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Filter trips by the cleaning rules and add derived calendar and price columns. Duplicates are kept."""
    return add_derived_columns(
        nan_to_null(trips_df.filter(rules.is_clean()))
    ).selectExpr(*CLEAN_TRIP_TYPES)


def compute_retention(
    trips_df: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows retained after cleaning and after key validation, per file and overall (as file ``all``)."""
    flagged_df = trips_df.selectExpr(
        "file_month",
        f"{rules.is_clean()} AS clean",
        f"{rules.has_valid_keys()} AS keyed",
    )
    per_file_df = flagged_df.groupBy("file_month").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr("count_if(clean) AS clean_rows"),
        F.expr("count_if(clean AND keyed) AS loaded_rows"),
    )
    totals_df = per_file_df.selectExpr(
        "'all'", *(f"coalesce(sum({name}), 0)" for name in per_file_df.columns[1:])
    )
    return per_file_df.union(totals_df).selectExpr(
        "*", f"{percent('clean_rows', 'raw_rows')} AS retained_pct"
    )


def count_rule_failures(
    trips_df: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows that fail each rule and the rows that fail only that rule, in a single pass."""
    conditions = rules.cleaning() | rules.keys()
    rule_bits = {name: 1 << position for position, name in enumerate(conditions)}
    failure_mask_expr = " + ".join(
        f"IF({conditions[name]}, 0, {bit})" for name, bit in rule_bits.items()
    )
    mask_counts_df = trips_df.groupBy(F.expr(failure_mask_expr).alias("failed")).count()
    failure_structs = ", ".join(
        f"""struct('{name}' AS rule,
                   coalesce(sum(count) FILTER (WHERE failed & {bit} <> 0), 0) AS failed_rows,
                   coalesce(sum(count) FILTER (WHERE failed = {bit}), 0) AS sole_failures)"""
        for name, bit in rule_bits.items()
    )
    return (
        mask_counts_df.selectExpr(
            "sum(count) AS total", f"array({failure_structs}) AS costs"
        )
        .selectExpr("total", "inline(costs)")
        .selectExpr(
            "rule",
            "failed_rows",
            "sole_failures",
            f"{percent('failed_rows', 'total')} AS failed_pct",
        )
    )


def split_rejected(
    trips_df: DataFrame, rules: TripRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split trips into (valid, rejected). Rejected rows include the rejecting ``stage`` and all failure ``reasons``."""
    conditions = rules.cleaning() | rules.keys()
    is_valid = all_of(conditions.values())
    reason_exprs = ", ".join(
        f"IF({condition}, NULL, '{name}')" for name, condition in conditions.items()
    )
    rejected_df = trips_df.filter(f"({is_valid}) IS NOT TRUE").selectExpr(
        "*",
        f"IF({rules.is_clean()}, 'load', 'clean') AS stage",
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )
    return trips_df.filter(is_valid), rejected_df
