"""SQL expressions for per-trip ratios and labels."""

from tripmart.functions.literals import lookup

# Distance bands used in reports, and their exclusive upper bounds in miles. The last band is unbounded.
DISTANCE_BANDS = ("0-1 milla", "1-3 millas", "3-5 millas", "5-10 millas", "10+ millas")
DISTANCE_BAND_UPPER_BOUNDS = (1, 3, 5, 10)


def tip_percent(tip: str = "tip_amount", fare: str = "fare_amount") -> str:
    """Compute the tip as an unrounded percentage of the fare if the fare is positive, otherwise 0."""
    return f"IF({fare} > 0, {tip} / {fare} * 100, 0D)"


def price_per_mile(fare: str = "fare_amount", distance: str = "trip_distance") -> str:
    """Compute the unrounded fare per mile if the distance is positive, otherwise 0."""
    return f"IF({distance} > 0, {fare} / {distance}, 0D)"


def distance_band_number(distance: str = "trip_distance") -> str:
    """Map a distance to its zero-based band index. Null and NaN distances fall in the last band."""
    cases = " ".join(
        f"WHEN {distance} < {upper_bound} THEN {band}"
        for band, upper_bound in enumerate(DISTANCE_BAND_UPPER_BOUNDS)
    )
    return f"CASE {cases} ELSE {len(DISTANCE_BAND_UPPER_BOUNDS)} END"


def distance_band_name(band_number: str) -> str:
    """Map a distance band index to its label."""
    return lookup(band_number, dict(enumerate(DISTANCE_BANDS)))
