"""Helpers for building trip records and small test tables, and for inspecting results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripmart.schemas import DIMENSION_TYPES, DROPOFF, PICKUP, RAW_TRIP_TYPES, to_ddl

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    pickup: str | None = "2023-01-16 08:00:00", seconds: float | None = 600, **overrides
) -> dict:
    """Build a valid trip whose ``file_month`` matches its pickup month, then apply ``overrides``."""
    pickup_ts = pickup and datetime.fromisoformat(pickup)
    return {
        "file_month": (pickup or "2023-01")[:7],
        "vendorid": 1,
        PICKUP: pickup_ts,
        DROPOFF: (
            None
            if pickup_ts is None or seconds is None
            else pickup_ts + timedelta(seconds=seconds)
        ),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.5,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
    } | overrides


def make_arrow_table(records, types=RAW_TRIP_TYPES) -> pa.Table:
    """Build an Arrow table from dict or tuple records."""
    rows = [
        record if isinstance(record, dict) else dict(zip(types, record))
        for record in records
    ]
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in types.items())
    )


def make_df(spark, records, types=RAW_TRIP_TYPES):
    return spark.createDataFrame(make_arrow_table(records, types), to_ddl(types))


def write_table(path: Path, records, types=RAW_TRIP_TYPES) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, types), path)
    return path


def zones(spark, *records):
    """Build a zone dimension from (id, borough, name) tuples."""
    return make_df(
        spark, [(*record, "Core") for record in records], DIMENSION_TYPES["dim_zone"]
    )


def rows(df, *columns) -> list[tuple]:
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def values(df, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def row_multiset(df, *columns) -> Counter:
    return Counter(rows(df, *columns))


def snapshot_data_files(directory) -> dict[str, bytes]:
    """Return the contents of every data file under ``directory``, to verify that a job did not modify them."""
    return {str(path): path.read_bytes() for path in Path(directory).rglob("part-*")}


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean", useArrow=False
    ).asNondeterministic()
    return df.filter(count_row_udf()), rows_read
