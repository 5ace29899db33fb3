"""Tests for scalar SQL expressions, using decimal, NumPy and csv as reference implementations."""

import csv
import io
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import NAN, make_df, values
from tripmart.functions import numeric, text, times, trips
from tripmart.functions.literals import is_in, literal, lookup


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates an expression over rows with columns x and y."""

    def evaluate_expression(expression, inputs, data_type="double"):
        records = [entry if isinstance(entry, tuple) else (entry,) for entry in inputs]
        return values(
            make_df(spark, records, {"x": data_type, "y": data_type}), expression
        )

    return evaluate_expression


def test_round_to_cents_matches_decimal_round_half_up(evaluate):
    ties = [
        sign * (base + step) / 1000
        for sign in (1, -1)
        for base in (0, 10**10)
        for step in range(5, 30000, 5)
    ]
    amounts = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    expected = [
        float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate(numeric.round_to_cents("x"), amounts) == expected


def test_round_to_cents_never_returns_negative_zero(evaluate):
    assert [
        str(value) for value in evaluate(numeric.round_to_cents("x"), [-0.004, -0.0])
    ] == ["0.0", "0.0"]


@pytest.mark.parametrize("places", [2, 4])
def test_round_half_even_matches_numpy(evaluate, places):
    amounts = np.arange(-20000, 20000, 5) / 10 ** (places + 1)
    assert (
        evaluate(numeric.round_half_even("x", places), amounts.tolist())
        == amounts.round(places).tolist()
    )


def test_divide_hundredths_avoids_double_rounding(evaluate):
    inputs = [(19_999, 40_000), (1, 2), (-1, 2), (10**15 // 2 - 1, 10**15), (5, 0)]
    assert evaluate(numeric.divide_hundredths("x", "y"), inputs, "bigint") == [
        0.0,
        0.01,
        -0.01,
        0.0,
        None,
    ]


def test_percent_change_is_null_for_zero_or_null_baseline(evaluate):
    inputs = [(150, 100), (1, 3), (5, 0), (5, None), (4 * 10**15, 10**15)]
    assert evaluate(numeric.percent_change("x", "y"), inputs, "bigint") == [
        50.0,
        -66.67,
        None,
        None,
        300.0,
    ]


def test_clamp_preserves_null(evaluate):
    assert evaluate(numeric.clamp("x", (0.0, 5.0)), [-1.0, 2.5, math.inf, None]) == [
        0.0,
        2.5,
        5.0,
        None,
    ]


def test_truncate_rounds_towards_zero_without_overflow(evaluate):
    assert evaluate(numeric.truncate("x"), [2.9, -2.9, 1e300, None]) == [
        2,
        -2,
        2**63 - 1,
        None,
    ]


def test_nan_is_treated_as_missing_and_out_of_range(evaluate):
    assert evaluate(numeric.is_not_null_or_nan("x"), [NAN, None, 0.0]) == [
        False,
        False,
        True,
    ]
    assert evaluate(numeric.in_range("x", (0.0, math.inf)), [NAN]) == [False]


def test_ratios_are_zero_for_null_or_non_positive_divisor(evaluate):
    inputs = [(2.0, 8.0), (2.0, 0.0), (2.0, -1.0), (2.0, None), (None, 8.0)]
    assert evaluate(trips.tip_percent("x", "y"), inputs) == [25.0, 0.0, 0.0, 0.0, None]
    assert evaluate(trips.price_per_mile("x", "y"), inputs) == [
        0.25,
        0.0,
        0.0,
        0.0,
        None,
    ]


def test_distance_bands_include_lower_bound(evaluate):
    bands = evaluate(
        trips.distance_band_name(trips.distance_band_number("x")),
        [-1.0, 1.0, 3.0, 9.99, 10.0, None],
    )
    assert bands == [
        "0-1 milla",
        "1-3 millas",
        "3-5 millas",
        "5-10 millas",
        "10+ millas",
        "10+ millas",
    ]


def test_minutes_between_uses_wall_clock_time_across_dst(evaluate):
    intervals = [
        ("2024-03-10 01:50:00", "2024-03-10 03:10:30"),
        ("2024-03-10 02:30:00", "2024-03-10 03:10:00"),
        ("2023-11-05 01:50:00", "2023-11-05 01:10:00"),
        ("2023-01-01 00:00:00", "2023-01-01 00:01:00.300"),
    ]
    inputs = [tuple(map(datetime.fromisoformat, interval)) for interval in intervals]
    assert evaluate(times.minutes_between("x", "y"), inputs, "timestamp_ntz") == [
        80.5,
        40.0,
        -40.0,
        1.005,
    ]


def test_day_name_treats_monday_as_zero(evaluate):
    names = evaluate(times.day_name("x", times.SPANISH_DAYS), [0, 2, 7, None], "int")
    assert names == ["Lunes", "Miércoles", None, None]


def test_literals_escape_quotes_and_backslashes(evaluate):
    name = "Ferryman's \\ 'Wharf'"
    assert evaluate(
        f"x = {literal(name)} AND {is_in('x', [name])}", [name], "string"
    ) == [True]
    assert evaluate(
        f"struct({is_in('x', [])}, int({lookup('x', {})}))", [name], "string"
    ) == [(False, None)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text(' ,"aé\\', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_csv_line_round_trips_csv_writer_output(evaluate, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate(text.split_csv_line("x"), buffer.getvalue().splitlines(), "string")
        == records
    )


def test_split_csv_line_parses_large_field_and_rejects_unclosed_quote(evaluate):
    large_field = 'say "hi", ' * 100_000
    line = '1,"' + large_field.replace('"', '""') + '"'
    assert evaluate(text.split_csv_line("x"), [line, line[:-1]], "string") == [
        ["1", large_field],
        None,
    ]


def test_parse_value_is_stricter_than_a_cast(evaluate):
    numbers = ["1", "-1.50", "1e2", "12f", "NaN", "0x1p3", ""]
    assert evaluate(text.parse_value("x", "double"), numbers, "string") == [
        1.0,
        -1.5,
        100.0,
        None,
        None,
        None,
        None,
    ]
    timestamps = [
        "2024-03-10 02:30:00",
        "2023-02-30 10:00:00",
        "2023",
        "2023-01-01T10:00:00",
        "2023-01-01 24:00:00",
    ]
    parsed = evaluate(text.parse_value("x", "timestamp_ntz"), timestamps, "string")
    assert parsed == [datetime(2024, 3, 10, 2, 30), None, None, None, None]
