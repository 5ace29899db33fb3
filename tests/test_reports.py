"""Tests for how reports handle ties, missing periods and null names, using hand-crafted trips."""

from tests.builders import make_df, rows, make_trip, values, zones
from tripmart.operators import warehouse_reports
from tripmart.operators.facts import build_facts


def make_trips_by_zone(spark, fares_by_zone):
    return make_df(
        spark,
        [
            make_trip(pulocationid=zone, fare_amount=float(fare))
            for zone, fare in fares_by_zone
        ],
    )


def make_facts_by_month(spark, fares_by_month):
    trips = [
        make_trip(f"{month}-15 10:00:00", fare_amount=float(fare))
        for month, fare in fares_by_month.items()
    ]
    return build_facts(make_df(spark, trips))


def test_tied_zones_share_rank_and_next_rank_is_skipped(spark):
    zones_df = zones(
        spark, (1, "East", "A"), (2, "East", "B"), (3, "East", "C"), (4, None, "D")
    )
    facts_df = build_facts(
        make_trips_by_zone(spark, [(1, 10), (2, 10), (3, 5), (4, 1)])
    )
    ranking_df = warehouse_reports.zone_rank_in_borough(facts_df, zones_df)
    assert rows(ranking_df, "borough", "rank_in_borough") == [
        ("East", 1),
        ("East", 1),
        ("East", 3),
        (None, 1),
    ]


def test_month_over_month_spans_missing_months_and_cumulative_revenue_resets_yearly(
    spark,
):
    facts_df = make_facts_by_month(
        spark, {"2022-12": 100, "2023-02": 150, "2023-03": 0, "2023-04": 10}
    )
    assert values(warehouse_reports.month_over_month(facts_df), "mom_pct_change") == [
        None,
        50.0,
        -100.0,
        None,
    ]
    assert values(
        warehouse_reports.cumulative_revenue(facts_df), "cumulative_revenue"
    ) == [100.0, 150.0, 150.0, 160.0]


def test_year_over_year_compares_only_consecutive_years(spark):
    facts_df = make_facts_by_month(
        spark, {"2022-05": 100, "2024-05": 150, "2023-06": 10, "2024-06": 30}
    )
    report_df = warehouse_reports.borough_year_over_year(
        facts_df, zones(spark, (1, None, "A"))
    )
    assert rows(report_df.dropna(subset="prev_year_revenue")) == [
        (None, 2024, 6, 30.0, 10.0, 200.0)
    ]


def test_ranks_hours_by_rounded_mean_fare(spark):
    fares = [(8, 10.0), (9, 10.0), (9, 10.0), (9, 10.01), (10, 9.99)]
    facts_df = build_facts(
        make_df(
            spark,
            [
                make_trip(f"2024-01-01 {hour:02d}:00:00", fare_amount=fare)
                for hour, fare in fares
            ],
        )
    )
    ranking_df = warehouse_reports.hour_rank_by_weekday(facts_df)
    assert rows(ranking_df, "dia", "hour", "rank_by_fare") == [
        ("Lunes", 8, 1),
        ("Lunes", 9, 1),
        ("Lunes", 10, 3),
    ]


def test_tip_percentiles_round_half_cent_up(spark):
    facts_df = build_facts(
        make_df(spark, [make_trip(tip_amount=1.0), make_trip(tip_amount=1.01)])
    )
    report_df = warehouse_reports.tip_percentiles_top_zones(
        facts_df, zones(spark, (1, "East", None))
    )
    assert rows(report_df) == [(None, 1.0, 1.01, 1.01, 1.01, 1.01)]
