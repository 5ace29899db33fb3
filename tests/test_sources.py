"""Tests for file sources: Parquet schema drift, CSV directories, lookup tables and exchange rates."""

from datetime import datetime

import pytest

from tests.awkward import SOURCE_FILE_TYPES
from tests.builders import NAN, make_df, rows, make_trip, values, write_table
from tripmart.queries.ingestion import union_drifted_schemas
from tripmart.schemas import PICKUP, TRIP_TYPES
from tripmart.session import using
from tripmart.sources.catalogues import (
    parse_zone_lines,
    read_dimensions,
    read_zones_if_exists,
)
from tripmart.sources.csv_extracts import parse_extracts, read_lines
from tripmart.sources.exchange_rates import (
    extract_all_rates,
    get_current_quote,
    extract_peso_rates_with_fallback,
    read_snapshots,
)
from tripmart.sources.landing import LandingFolder
from tripmart.sources.layouts import conform_to_schema
from tripmart.sources.tables import TABLE_TYPES, read_extract_lines, read_trips


def test_monthly_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    schema_without_fee = {
        name: dtype for name, dtype in SOURCE_FILE_TYPES.items() if name != "file_month"
    }
    integer_fields = {"passenger_count": 3, "ratecodeid": 1}
    raw_dir = tmp_path / "raw"
    write_table(
        raw_dir / "2022/trips 2022-01.parquet",
        [make_trip(**integer_fields)],
        schema_without_fee,
    )
    write_table(
        raw_dir / "2023/trips_2023-01.parquet", [make_trip(airport_fee=NAN)], TRIP_TYPES
    )
    write_table(
        raw_dir / "2023/trips_2023-02.parquet",
        [make_trip(Airport_fee=1.75, **integer_fields)],
        schema_without_fee | {"Airport_fee": "double"},
    )
    (raw_dir / "2023/notes_2023-03.txt").write_text("not a trip file")

    trips_df = read_trips(spark, str(tmp_path)).orderBy("file_month")
    assert dict(trips_df.dtypes) == TABLE_TYPES["raw_trips"]
    expected = [("2022-01", 3.0, 0.0), ("2023-01", 1.0, None), ("2023-02", 3.0, 1.75)]
    assert rows(trips_df, "file_month", "passenger_count", "airport_fee") == expected


def test_reads_only_selected_years_and_derives_source_year_from_directory(
    spark, tmp_path
):
    write_table(
        tmp_path / "2023/trips_2022-12.parquet",
        [make_trip("2024-05-01 10:00:00")],
        TRIP_TYPES,
    )
    (tmp_path / "2022").mkdir()
    (tmp_path / "2022/trips_2022-01.parquet").write_text(
        "made-up junk that no reader could open"
    )
    trips_df = LandingFolder(spark, str(tmp_path), (2023, 2024)).read_all()
    assert rows(trips_df, "file_month", "source_year") == [("2022-12", 2023)]


def test_years_with_same_layout_share_scan_and_preserve_source_year(spark, tmp_path):
    year_dirs = {"2022-01": "2022", "2022-12": "2023", "2024-01": "source_year=2024"}
    for month, year_dir in year_dirs.items():
        write_table(
            tmp_path / f"{year_dir}/trips_{month}.parquet", [make_trip()], TRIP_TYPES
        )
    landing = LandingFolder(spark, str(tmp_path))
    assert [scan.months for scan in landing.scans(year_dirs)] == [
        {"2022-01", "2022-12"},
        {"2024-01"},
    ]
    actual = dict(rows(landing.read_all(), "file_month", "source_year"))
    assert actual == {"2022-01": 2022, "2022-12": 2023, "2024-01": 2024}


def test_missing_input_raises_file_not_found(spark, tmp_path):
    (tmp_path / "raw_trips.parquet").mkdir()
    (tmp_path / "raw_trips.parquet/_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="no input files"):
        read_trips(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="2023 to 2024"):
        LandingFolder(spark, str(tmp_path), (2023, 2024)).read_all()


def test_unparseable_timestamp_becomes_null(spark):
    raw_df = make_df(
        spark, [("2024-03-10 02:30:00",), ("no clock",)], {PICKUP.upper(): "string"}
    )
    assert values(conform_to_schema(raw_df), PICKUP) == [
        datetime(2024, 3, 10, 2, 30),
        None,
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {number}" if number % 50 else "" for number in range(1, 2000)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with using(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_lines(spark, str(tmp_path))
    actual = rows(
        lines_df, "substring_index(file_name, '/', -1)", "line_no", "line_text"
    )
    assert sorted(actual) == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]


def test_csv_files_are_unioned_using_per_file_headers(spark, tmp_path):
    (tmp_path / "extracts").mkdir()
    (tmp_path / "extracts/a.csv").write_text(
        "Fare_Amount,Airport_fee\n10.5,\n7\n", encoding="utf-8-sig"
    )
    (tmp_path / "extracts/b.csv").write_text('tip_amount,"fare_amount"\n"1,5",8\n')
    trips_df, rejected_df = parse_extracts(read_extract_lines(spark, str(tmp_path)))
    expected = [(10.5, None, None), (8.0, None, 0.0)]
    assert (
        rows(trips_df.orderBy("file_name"), "fare_amount", "tip_amount", "airport_fee")
        == expected
    )
    assert rows(rejected_df, "line_no", "reason", "line_text") == [
        (3, "field_count", "7")
    ]


def test_dimensions_fall_back_to_zone_csv_and_standard_codes(spark, tmp_path):
    assert read_zones_if_exists(spark, str(tmp_path)) is None
    (tmp_path / "zone_lookup.csv").write_text(
        '"LocationID","Borough","Zone","service_zone"\n7,"N/A","Mill, Old",""\n'
    )
    dimensions = read_dimensions(spark, str(tmp_path))
    assert rows(dimensions["dim_zone"]) == [(7, None, "Mill, Old", None)]
    assert rows(dimensions["dim_payment"])[:2] == [(1, "Credit card"), (2, "Cash")]
    assert (dimensions["dim_vendor"].count(), dimensions["dim_ratecode"].count()) == (
        2,
        6,
    )


def test_exchange_rate_uses_json_file_or_fallback_when_missing(spark, tmp_path):
    assert get_current_quote(read_snapshots(spark, str(tmp_path))).rate == 17.5
    (tmp_path / "exchange_rate.json").write_text(
        '{\n  "rates": {\n    "USD": 1,\n    "MXN": 17.33\n  }\n}\n'
    )
    quote = get_current_quote(read_snapshots(spark, str(tmp_path)))
    assert (quote.rate, quote.used_fallback) == (17.33, False)


def test_invalid_latest_response_uses_fallback_instead_of_older_rate(spark):
    responses = [
        (2, datetime(2024, 1, 1), '{"rates": {}}'),
        (1, datetime(2024, 1, 2), '{"rates": {"MXN": 20}}'),
    ]
    quote = get_current_quote(make_df(spark, responses, TABLE_TYPES["fx_snapshots"]))
    assert (quote.rate, quote.used_fallback, quote.body) == (
        17.5,
        True,
        '{"rates": {}}',
    )


def test_quote_inside_csv_field_is_literal(spark):
    lines = [
        "header",
        '1,North,Pier 5" Dock,Core',
        '2,No"rth,Do"cks,Core',
        '3,"N""o,"rth",x,""',
        '4,a,b"c,"d',
    ]
    assert rows(
        parse_zone_lines(
            make_df(spark, enumerate(lines, 1), TABLE_TYPES["zone_csv_lines"])
        )
    ) == [
        (2, 1, "North", 'Pier 5" Dock', "Core"),
        (3, 2, 'No"rth', 'Do"cks', "Core"),
        (4, 3, 'N"o,rth"', "x", None),
    ]


def test_rate_parsing_accepts_duplicate_currencies_but_rejects_trailing_content(spark):
    bodies = [
        '{"rates":{"MXN":20,"EUR":1,"EUR":2}}',
        '{"rates":{"MXN":20}}, "end"',
        '{"rates":{"MXN":20}}, "end"]',
    ]
    snapshots_df = make_df(
        spark,
        [(fetch_id, None, body) for fetch_id, body in enumerate(bodies)],
        TABLE_TYPES["fx_snapshots"],
    )
    assert values(
        extract_peso_rates_with_fallback(snapshots_df).orderBy("fetch_id"),
        "usd_mxn_rate",
    ) == [20, 17.5, 17.5]
    assert sorted(
        rows(extract_all_rates(snapshots_df), "fetch_id", "currency", "rate")
    ) == [(0, "EUR", 2), (0, "MXN", 20)]


def test_file_extensions_are_case_insensitive_and_skipped_files_are_logged(
    spark, tmp_path, caplog
):
    (tmp_path / "extracts").mkdir()
    for name in ("A [1].CSV", "b.csv.bak"):
        (tmp_path / "extracts" / name).write_text(name)
    for name in ("trips_2023-01.PARQUET", "trips_2023-02.parquet.bak"):
        write_table(tmp_path / "raw/2023" / name, [make_trip()], TRIP_TYPES)
    assert values(read_extract_lines(spark, str(tmp_path)), "line_text") == [
        "A [1].CSV"
    ]
    assert values(read_trips(spark, str(tmp_path)), "file_month") == ["2023-01"]
    assert "b.csv.bak" in caplog.text and "2023-02.parquet.bak" in caplog.text
