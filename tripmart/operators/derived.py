"""Row-level derived columns for trips."""

from pyspark.sql import DataFrame

from tripmart.functions.numeric import round_half_even
from tripmart.functions.times import (
    day_name,
    year_from_label,
    minutes_between,
    month_label,
)
from tripmart.functions.trips import (
    distance_band_name,
    distance_band_number,
    price_per_mile,
    tip_percent,
)
from tripmart.schemas import DROPOFF, PICKUP

# Calendar columns use the pickup time, with Monday as day 0. Only source_year is derived from file_month.
DERIVED_COLUMNS = {
    "source_year": year_from_label("file_month"),
    "pickup_dt": PICKUP,
    "dropoff_dt": DROPOFF,
    "hour": f"hour({PICKUP})",
    "dayofweek": f"weekday({PICKUP})",
    "day_name": day_name(f"weekday({PICKUP})"),
    "month": f"month({PICKUP})",
    "year": f"year({PICKUP})",
    "month_year": month_label(f"year({PICKUP})", f"month({PICKUP})"),
    "duration_min": minutes_between(PICKUP, DROPOFF),
    "tip_pct": round_half_even(tip_percent(), 2),
    "price_per_mile": round_half_even(price_per_mile(), 4),
    "distance_band": distance_band_name(distance_band_number()),
}


def add_derived_columns(trips_df: DataFrame, *columns: str) -> DataFrame:
    """Add the given ``DERIVED_COLUMNS`` (all by default) to raw trips."""
    return trips_df.selectExpr(
        "*",
        *(f"{DERIVED_COLUMNS[name]} AS {name}" for name in columns or DERIVED_COLUMNS),
    )
