"""Tests for JDBC loads, using an in-memory database embedded in the test JVM."""

import pytest

from tests.builders import rows, zones
from tripmart.errors import ReconciliationError
from tripmart.sources.database import Database, get_session_database


@pytest.fixture
def database(spark):
    return get_session_database(spark)


@pytest.fixture(params=["UTC", "America/New_York"])
def machine_time_zone(spark, request):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone(request.param))
    yield
    time_zone_cls.setDefault(original_time_zone)


def test_retries_load_on_row_count_mismatch(spark, database, monkeypatch):
    counts = iter([4, 3])
    monkeypatch.setattr(Database, "count", lambda self, name: next(counts))
    database.replace_table("numbers", spark.range(3), 3)
    assert sorted(rows(database.read("numbers"))) == [(0,), (1,), (2,)]


def test_persistent_row_count_mismatch_raises(spark, database):
    with pytest.raises(ReconciliationError, match="holds 3 rows, but 4"):
        database.replace_table("numbers", spark.range(3), 4)


def test_connection_uses_session_config_and_repr_hides_password(spark):
    session = spark.newSession()
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/taxi",
        "password": "made-up",
        "connections": "32",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.tripmart.jdbc.{key}", value)
    database = get_session_database(session)
    assert (database.url, database.options, database.connections) == (
        settings["url"],
        {"password": "made-up"},
        32,
    )
    assert "made-up" not in repr(database)
