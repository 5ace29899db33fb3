"""SQL expressions for date parts and durations of wall-clock (``timestamp_ntz``) timestamps.

``date_format`` and ``timestampdiff`` are avoided because they convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap.
"""

from collections.abc import Sequence
from datetime import datetime

from tripmart.functions.literals import literal, lookup

YearRange = tuple[int, int]

# Weekday names, starting with Monday.
ENGLISH_DAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SPANISH_DAYS = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


def day_name(weekday: str, names: Sequence[str] = ENGLISH_DAYS) -> str:
    """Map a weekday index from 0 (Monday) to 6 to its name, or null if it is out of range."""
    return lookup(weekday, dict(enumerate(names)))


def month_label(year: str, month: str) -> str:
    """Format a year and month as ``yyyy-MM``."""
    return f"concat(lpad(string({year}), 4, '0'), '-', lpad(string({month}), 2, '0'))"


def year_from_label(label: str) -> str:
    """Extract the year from a ``yyyy-MM`` label."""
    return f"try_cast(substring({label}, 1, 4) AS INT)"


def month_from_label(label: str) -> str:
    """Extract the month from a ``yyyy-MM`` label."""
    return f"try_cast(substring({label}, 6, 2) AS INT)"


def in_year_range(timestamp: str, years: YearRange) -> str:
    """Check whether a timestamp is in the inclusive year range, in a form that allows predicate pushdown."""
    start = datetime(years[0], 1, 1)
    end = datetime(years[1] + 1, 1, 1)
    return f"({timestamp} >= {literal(start)} AND {timestamp} < {literal(end)})"


def minutes_between(start: str, end: str) -> str:
    """Compute signed, fractional wall-clock minutes. The slower decimal cast is used only for fractional seconds."""
    interval = f"({end} - {start})"
    seconds = f"CAST({interval} AS BIGINT)"
    microseconds = (
        f"rint(CAST(try_cast({interval} AS DECIMAL(18, 6)) AS DOUBLE) * 1000000)"
    )
    return f"IF(CAST({seconds} AS INTERVAL SECOND) = {interval}, {seconds} / 60, {microseconds} / 60000000)"


def duration_in_range(start: str, end: str, minutes: tuple[float, float]) -> str:
    """Check whether the duration from ``start`` to ``end`` is within the inclusive range of minutes."""
    min_duration, max_duration = (
        f"INTERVAL '{limit * 60:.6f}' SECOND" for limit in minutes
    )
    return f"({end} - {start} BETWEEN {min_duration} AND {max_duration})"


def list_month_labels(years: YearRange) -> list[str]:
    """Return all ``yyyy-MM`` labels in the inclusive year range, in chronological order."""
    return [
        f"{year:04d}-{month:02d}"
        for year in range(years[0], years[1] + 1)
        for month in range(1, 13)
    ]
