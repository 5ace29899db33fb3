"""Test that queries expressible in SQL match their reference SQL on generated and edge-case data."""

from importlib import resources

import pytest

from tests.comparison import assert_same_table, run_sql
from tripmart.cli import get_queries_by_name
from tripmart.queries import reports, sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in get_queries_by_name().items()
    if (resources.files(sql) / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fare_outliers_match_reference_sql_and_have_unique_ids(spark, folder):
    outliers_df = reports.fare_outliers(spark, folder)
    expected = run_sql(sql.build_expected_sql("highest_fare_outliers"), folder)
    assert_same_table(outliers_df.drop("trip_id"), expected, ordered=True)
    assert outliers_df.select("trip_id").distinct().count() == expected.num_rows > 0
