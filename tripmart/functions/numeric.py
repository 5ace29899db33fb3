"""SQL expressions for range checks, ratios and the three rounding modes used for trip data.

Derived ratios round half to even in binary floating point (``round_half_even``). Stored amounts round half
away from zero based on their decimal representation (``round_to_cents``). Report metrics are exact quotients
of integer hundredths, rounded once (``divide_hundredths``).
"""

from tripmart.functions.literals import literal

Bounds = tuple[float, float]


def in_range(value: str, bounds: Bounds) -> str:
    """Check whether ``value`` is within the inclusive bounds. NaN is always out of range."""
    return f"({value} BETWEEN {literal(bounds[0])} AND {literal(bounds[1])})"


def is_not_null_or_nan(value: str) -> str:
    """Check whether a double is neither null nor NaN."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def clamp(value: str, bounds: Bounds) -> str:
    """Clamp ``value`` to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = map(literal, bounds)
    return f"CASE WHEN {value} <= {low} THEN {low} WHEN {value} >= {high} THEN {high} ELSE {value} END"


def truncate(value: str) -> str:
    """Truncate toward zero, saturating at the bigint limits."""
    return f"IF({value} < 0, ceil({value}), floor({value}))"


def percent(part: str, total: str) -> str:
    """Compute ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return f"(try_divide({part}, {total}) * 100)"


def round_half_even(value: str, decimals: int) -> str:
    """Scale a double, round to the nearest integer with ties to even, and scale back, as NumPy does."""
    scale = 10**decimals
    return f"(rint(({value}) * {scale}) / {scale})"


def round_to_cents(value: str) -> str:
    """Round a double to two places based on its decimal representation: 0.995 -> 1.00 and -1.005 -> -1.01.

    The decimal representation reaches a half-cent boundary exactly when the value reaches the double nearest to
    that boundary, so a single comparison replaces a much slower cast to decimal.
    """
    floor_cents = f"floor(abs({value}) * 100)"
    cents = f"{floor_cents} + IF(abs({value}) >= ({floor_cents} + 0.5D) / 100, 1D, 0D)"
    return f"(signum({value}) * ({cents}) / 100 + 0D)"


def to_hundredths(value: str) -> str:
    """Convert a double or decimal with two decimal places to integer hundredths for fast, exact sums."""
    return f"CAST(rint(CAST({value} AS DOUBLE) * 100) AS BIGINT)"


def from_hundredths(value: str) -> str:
    """Convert exact hundredths to a double with two decimal places, rounding half away from zero."""
    return f"(CAST(round({value}) AS DOUBLE) / 100)"


def divide_hundredths(total_hundredths: str, divisor: str) -> str:
    """Divide a total in hundredths by an integer, rounding once to two places. Return null for a zero divisor."""
    return from_hundredths(
        f"try_divide(CAST({total_hundredths} AS DECIMAL(22, 0)), {divisor})"
    )


def percent_change(current: str, base: str) -> str:
    """Compute the percent change between two integers to two places, or null if ``base`` is null or zero."""
    return divide_hundredths(
        f"CAST({current} - {base} AS DECIMAL(20, 0)) * 10000", base
    )
