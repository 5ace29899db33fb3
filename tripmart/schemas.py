"""Column names and Spark types of the tables shared between jobs, in column order."""

from collections.abc import Mapping

from tripmart.functions.literals import quoted

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The dollar amounts on a trip record.
PRICE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

TRIP_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
}
TRIP_COLUMNS = tuple(TRIP_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in TRIP_TYPES.items() if dtype in ("bigint", "double")
)

# file_month (yyyy-MM) identifies the row's monthly source file and may differ from the pickup month.
RAW_TRIP_TYPES = {"file_month": "string", **TRIP_TYPES}

# Schema of incoming trip batches: integer passenger counts and rate codes, and no airport fee.
DELIVERY_TYPES = {
    name: {"passenger_count": "int", "ratecodeid": "bigint"}.get(name, dtype)
    for name, dtype in RAW_TRIP_TYPES.items()
    if name != "airport_fee"
}

# Default values for columns missing from a file. Older files predate the airport fee.
ABSENT_COLUMN_DEFAULTS = {"airport_fee": 0.0}

CLEAN_TRIP_TYPES = {
    "file_month": "string",
    "source_year": "int",
    "vendorid": "bigint",
    "pickup_dt": "timestamp_ntz",
    "dropoff_dt": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "hour": "int",
    "dayofweek": "int",
    "day_name": "string",
    "month": "int",
    "year": "int",
    "month_year": "string",
    "duration_min": "double",
    "tip_pct": "double",
    "price_per_mile": "double",
}

# Maps raw and clean column names to their warehouse names, where they differ.
WAREHOUSE_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
    "pickup_dt": "pickup_datetime",
    "dropoff_dt": "dropoff_datetime",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
    "payment_type": "payment_type_id",
    "dayofweek": "day_of_week",
}

# Fact columns and their warehouse storage types.
FACT_TYPES = {
    "vendor_id": "smallint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "duration_min": "decimal(8,2)",
    "passenger_count": "smallint",
    "trip_distance": "decimal(8,2)",
    "pu_location_id": "smallint",
    "do_location_id": "smallint",
    "ratecode_id": "smallint",
    "payment_type_id": "smallint",
    "fare_amount": "decimal(10,2)",
    "extra": "decimal(8,2)",
    "mta_tax": "decimal(8,2)",
    "tip_amount": "decimal(10,2)",
    "tip_pct": "decimal(10,2)",
    "tolls_amount": "decimal(10,2)",
    "improvement_surcharge": "decimal(8,2)",
    "total_amount": "decimal(10,2)",
    "congestion_surcharge": "decimal(8,2)",
    "airport_fee": "decimal(8,2)",
    "price_per_mile": "decimal(12,4)",
    "hour": "smallint",
    "day_of_week": "smallint",
    "month": "smallint",
    "year": "smallint",
}
FACT_TABLE_TYPES = {"trip_id": "bigint", "file_month": "string", **FACT_TYPES}

# The first column of each dimension is its primary key.
DIMENSION_TYPES = {
    "dim_vendor": {"vendor_id": "bigint", "vendor_name": "string"},
    "dim_payment": {"payment_type_id": "bigint", "payment_desc": "string"},
    "dim_ratecode": {"ratecode_id": "bigint", "ratecode_desc": "string"},
    "dim_zone": {
        "zone_id": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
}

# Maximum length, in characters, of each string column in the dimension tables.
VARCHAR_LENGTHS = {
    "vendor_name": 50,
    "payment_desc": 30,
    "ratecode_desc": 40,
    "borough": 30,
    "zone": 60,
    "service_zone": 30,
}

# Each foreign key of the fact table and the dimension it references.
FOREIGN_KEYS = {
    "vendor_id": "dim_vendor",
    "pu_location_id": "dim_zone",
    "do_location_id": "dim_zone",
    "ratecode_id": "dim_ratecode",
    "payment_type_id": "dim_payment",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
