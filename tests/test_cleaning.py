"""Tests for cleaning rules, fact table values and the clean-trip export."""

from decimal import Decimal

import pytest
from tests.builders import NAN, make_df, rows, make_trip, values
from tripmart.operators.cleaning import TripRules, clean_trips, split_rejected
from tripmart.operators.facts import cast_to_warehouse_types, build_facts
from tripmart.schemas import FACT_TYPES

ACCEPTED_CASES = [
    {"fare_amount": 0.0},
    {"fare_amount": 500.0},
    {"trip_distance": 0.001},
    {"trip_distance": 200.0},
    {"seconds": 60},
    {"seconds": 18_000},
    {"tip_amount": -1.0},
    {"pickup": "2024-12-31 23:59:59"},
]
REJECTED_CASES = [
    ({"fare_amount": -0.01}, "clean", "fare"),
    ({"fare_amount": 500.01}, "clean", "fare"),
    ({"trip_distance": 0.0}, "clean", "distance"),
    ({"trip_distance": 200.01}, "clean", "distance"),
    ({"seconds": 59}, "clean", "duration"),
    ({"seconds": 18_001}, "clean", "duration"),
    ({"passenger_count": NAN}, "clean", "passengers"),
    ({"passenger_count": 0.0}, "clean", "passengers"),
    ({"pickup": "2021-12-31 23:59:59"}, "clean", "year"),
    ({"pickup": None}, "clean", "duration,year"),
    ({"ratecodeid": NAN}, "clean", "required,rate_code"),
    ({"vendorid": None}, "load", "vendor"),
    ({"ratecodeid": 99.0, "payment_type": 0}, "load", "rate_code,payment"),
    ({"pulocationid": 266, "dolocationid": 0}, "load", "pickup_zone,dropoff_zone"),
]


def test_bounds_are_inclusive_and_all_rule_violations_are_reported(spark):
    trips_df = make_df(
        spark,
        [
            make_trip(**overrides)
            for overrides in ACCEPTED_CASES
            + [overrides for overrides, _, _ in REJECTED_CASES]
        ],
    )
    accepted_df, rejected_df = split_rejected(trips_df)
    assert accepted_df.count() == build_facts(trips_df).count() == len(ACCEPTED_CASES)
    assert rows(rejected_df, "stage", "reasons") == [
        (stage, reasons) for _, stage, reasons in REJECTED_CASES
    ]


def test_cleaning_keeps_duplicates_and_unknown_codes(spark):
    assert (
        clean_trips(
            make_df(
                spark,
                [make_trip(), make_trip(), make_trip(vendorid=6, ratecodeid=99.0)],
            )
        ).count()
        == 3
    )


def test_cleaning_rules_are_configurable(spark):
    trips_df = make_df(
        spark, [make_trip("2019-05-01 10:00:00", fare_amount=900.0), make_trip()]
    )
    assert values(
        clean_trips(trips_df, TripRules(fare=(0, 1000), years=(2019, 2019))),
        "fare_amount",
    ) == [900.0]


def test_derives_date_parts_from_pickup_and_source_year_from_file_month(spark):
    clean_df = clean_trips(
        make_df(spark, [make_trip("2024-01-01 02:30:00", file_month="2023-12")])
    )
    date_parts = rows(
        clean_df, "source_year", "hour", "dayofweek", "day_name", "month_year"
    )
    assert date_parts == [(2023, 2, 0, "Monday", "2024-01")]


@pytest.mark.parametrize(
    ("changes", "column", "stored"),
    [
        ({"trip_distance": 0.995}, "trip_distance", Decimal("1.00")),
        ({"tip_amount": -1.005}, "tip_amount", Decimal("-1.01")),
        ({"tip_amount": -1.0}, "tip_pct", Decimal("0")),
        ({"fare_amount": 0.0}, "tip_pct", Decimal("0")),
        ({"fare_amount": 0.01, "tip_amount": 20.0}, "tip_pct", Decimal("99999.99")),
        ({"trip_distance": 0.003}, "price_per_mile", Decimal("3333.3333")),
        ({"extra": 999999.994}, "extra", Decimal("999999.99")),
        ({"extra": 999999.995}, "extra", None),
        ({"tolls_amount": float("inf")}, "tolls_amount", None),
        ({"ratecodeid": 5.9}, "ratecode_id", 5),
    ],
)
def test_casts_fact_values_to_warehouse_types(spark, changes, column, stored):
    facts_df = cast_to_warehouse_types(
        build_facts(make_df(spark, [make_trip(**changes)]))
    )
    assert dict(facts_df.dtypes) == {"file_month": "string", **FACT_TYPES}
    assert values(facts_df, column) == [stored]
