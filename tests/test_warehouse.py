"""Tests for loading, appending to and refreshing the star schema, including failure recovery."""

import re
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    snapshot_data_files,
    make_df,
    rows,
    make_trip,
    write_table,
    zones,
)
from tripmart.errors import IntegrityError
from tripmart.operators.cleaning import clean_trips
from tripmart.plans.warehouse import Warehouse
from tripmart.queries.reports import run_monthly_update
from tripmart.queries.sql import build_expected_sql
from tripmart.schemas import FACT_TABLE_TYPES
from tripmart.sources.catalogues import read_dimensions

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    f"2023-{month:02d}-10 10:00:00" for month in range(1, 6)
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def dimensions(spark, awkward_dir):
    return read_dimensions(spark, awkward_dir)


def test_star_schema_is_queryable_and_load_is_idempotent(spark, tmp_path, dimensions):
    warehouse = Warehouse(spark, str(tmp_path))
    clean_df = clean_trips(
        make_df(
            spark,
            [make_trip(fare_amount=1.005, pulocationid=56), make_trip(vendorid=9)],
        )
    )
    for _ in range(3):
        warehouse.load(clean_df, dimensions)
        warehouse.current().register_in_catalog("taxi")
        assert dict(spark.table("fact_trips").dtypes) == FACT_TABLE_TYPES
        view_sql = "SELECT trip_id, pickup_zone, vendor_name FROM labelled_trips"
        assert rows(spark.sql(view_sql)) == [(1, "Twin", "Vendor 1")]
        join_sql = "SELECT zone, fare_amount FROM taxi.fact_trips JOIN taxi.dim_zone ON pu_location_id = zone_id"
        assert rows(spark.sql(join_sql)) == [("Twin", Decimal("1.01"))]


def test_key_violations_are_counted_and_previous_load_stays_published(
    spark, tmp_path, dimensions
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(clean_trips(make_df(spark, [make_trip()])), dimensions)
    files_before = snapshot_data_files(tmp_path)

    zones_with_duplicate_and_missing_keys = zones(
        spark, (1, "East", "A"), (1, "East", "B")
    )
    clean_df = clean_trips(
        make_df(spark, [make_trip(), make_trip(), make_trip(dolocationid=1)])
    )
    result = warehouse.load(
        clean_df, dimensions | {"dim_zone": zones_with_duplicate_and_missing_keys}
    )
    assert result.broken_tables == ["fact_trips", "dim_zone"]
    assert {("fact_trips", 3, 3, 2, 30.0), ("dim_zone", 2, 1, 0, None)} < set(
        rows(result.integrity)
    )
    assert files_before.items() <= snapshot_data_files(tmp_path).items()
    assert warehouse.current().facts().count() == spark.table("fact_trips").count() == 1


def test_incremental_load_with_unknown_foreign_key_leaves_files_unchanged(
    spark, tmp_path, dimensions
):
    warehouse = Warehouse(spark, str(tmp_path))
    two_zone_dimensions = dimensions | {
        "dim_zone": zones(spark, (1, "East", "A"), (2, "East", "B"))
    }
    warehouse.load(
        clean_trips(make_df(spark, [make_trip(JANUARY)])), two_zone_dimensions
    )
    fact_table = warehouse.current().fact_table
    files_before = snapshot_data_files(tmp_path)
    for load in (fact_table.append_new_files, fact_table.replace_files):
        with pytest.raises(IntegrityError, match=r"dolocationid 3 \(1 trips\)"):
            load(
                make_df(
                    spark,
                    [
                        make_trip(JANUARY),
                        make_trip(APRIL),
                        make_trip(APRIL, dolocationid=3),
                    ],
                )
            )
    assert snapshot_data_files(tmp_path) == files_before
