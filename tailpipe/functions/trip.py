"""Per-row column expressions for trips.

Every function returns a :class:`~pyspark.sql.Column` built only from
``pyspark.sql.functions``, so it stays inside whole-stage code generation and
works unchanged under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first (day_of_week 0 is Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Full English month names, January first (month_of_year 1 is January).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: str | Column = "pickup_ts", dropoff: str | Column = "dropoff_ts") -> Column:
    """Signed wall-clock seconds from pickup to dropoff, keeping fractions.

    Subtracting two ``timestamp_ntz`` values gives an exact day-time interval
    with no time zone involved, so daylight-saving changes, even wall-clock
    times that do not exist in the session's zone, shift nothing, and
    86400.5 s stays 86400.5.
    """
    return _interval_seconds(col(dropoff) - col(pickup))


def _interval_seconds(interval: Column) -> Column:
    """Seconds of a day-time interval as a double, microseconds kept.

    decimal(18,6) holds any interval up to 31,000 years in a single long, so
    the conversion stays cheap; it yields exactly microseconds / 1e6.
    """
    return interval.cast("interval second").cast("decimal(18,6)").cast("double")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row, which stand for all its values where rows are only compared.

    Nulls, NaN and zeros of either sign equal themselves.  The second takes the columns in reverse.
    """
    nulls = F.lit(0)
    for i, c in enumerate(columns):
        nulls = nulls + F.col(c).isNull().cast("int") * (1 << i)
    return [F.xxhash64(nulls, *columns).alias("digest_1"), F.xxhash64(*reversed(columns), nulls).alias("digest_2")]


def trip_co2_kgs(distance: str | Column = "trip_distance", grams_per_mile: str | Column = "co2_grams_per_mile") -> Column:
    """Kilograms of CO2: miles times grams per mile, divided by 1000."""
    return col(distance) * col(grams_per_mile) / F.lit(1000.0)


def avg_mph(distance: str | Column = "trip_distance", seconds: Column | None = None) -> Column:
    """Average speed in miles per hour with IEEE results for a zero duration.

    ANSI mode raises on a division by zero, so a zero duration is handled
    explicitly: distance times infinity gives the same +inf, -inf or NaN that
    IEEE division by +0.0 gives.
    """
    secs = duration_seconds() if seconds is None else seconds
    d = col(distance)
    return F.when(secs == 0, d * F.lit(_INF)).otherwise(d / (secs / F.lit(3600.0)))


def hour_of_day(ts: str | Column = "pickup_ts") -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(col(ts)).cast("bigint")


def day_of_week(ts: str | Column = "pickup_ts") -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return (F.dayofweek(col(ts)) - 1).cast("bigint")


def week_of_year(ts: str | Column = "pickup_ts") -> Column:
    """ISO 8601 week number 1-53 (early January can be week 53 of the prior year)."""
    return F.weekofyear(col(ts)).cast("bigint")


def month_of_year(ts: str | Column = "pickup_ts") -> Column:
    return F.month(col(ts)).cast("bigint")


def pickup_year(ts: str | Column = "pickup_ts") -> Column:
    return F.year(col(ts)).cast("bigint")


def weekday_label(dow: str | Column) -> Column:
    """Full weekday name for 0-6, null otherwise."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.try_element_at(names, (col(dow) + 1).cast("int"))


def month_label(month: str | Column, short: bool = False) -> Column:
    """Full (or three-letter) month name for 1-12, null otherwise."""
    names = F.array(*[F.lit(n[:3] if short else n) for n in MONTH_NAMES])
    return F.try_element_at(names, col(month).cast("int"))


def is_finite(c: str | Column) -> Column:
    """True for a finite double, false for +-inf and NaN, null for null."""
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def is_infinite(c: str | Column) -> Column:
    return F.abs(col(c)) == F.lit(_INF)


def to_bigint_rounded(c: str | Column) -> Column:
    """Cast to bigint, rounding half away from zero first (1.5 -> 2, -2.5 -> -3)."""
    return F.round(col(c)).cast("bigint")


def event_time(ts: str | Column) -> Column:
    """A ``timestamp`` instant for a wall-clock ``timestamp_ntz``, read as UTC.

    Structured Streaming watermarks need ``timestamp`` values.  Reading the
    wall clock as UTC keeps every gap between events exact, whatever the
    session time zone.
    """
    since_epoch = col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(_interval_seconds(since_epoch))
