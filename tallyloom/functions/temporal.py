"""Calendar periods, epoch times and time ranges. Times are UTC, and weeks start on Monday."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    datediff,
    dayofyear,
    floor,
    get,
    lit,
    lpad,
    months_between,
    pmod,
    rint,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from tallyloom.functions.columns import ColumnOrName, to_column, in_range, unpivot

TimeRange = tuple[datetime | None, datetime | None]

GRAINS = ("day", "week", "month")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TICKS_PER_SECOND = {"s": 1, "ms": 1000}
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_FULL_TIMESTAMP_PATTERN = (
    r"\A\s*\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?\s*\z"
)


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week or month."""
    _check_grain(grain)
    day = to_column(timestamp).cast("date")
    return day if grain == "day" else trunc(day, grain)


def explode_periods(timestamp: ColumnOrName, grains: Sequence[str] = GRAINS) -> Column:
    """Generate a ``grain, period_start`` row for each period that contains ``timestamp``."""
    return unpivot(
        {grain: period_start(timestamp, grain) for grain in grains},
        "grain",
        "period_start",
    )


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Return the number of calendar period boundaries crossed from ``start`` to ``end``."""
    start_period = period_start(start, grain)
    end_period = period_start(end, grain)
    if grain == "month":
        return months_between(end_period, start_period).cast("int")
    return (datediff(end_period, start_period) / (7 if grain == "week" else 1)).cast(
        "int"
    )


def period_label(timestamp: ColumnOrName, grain: str) -> Column:
    """Format a period as ``2018-03-05`` (day), ``2018-03`` (month), or year and week number.

    Week 01 starts on the year's first Monday; the days before it are week 00.
    """
    _check_grain(grain)
    day = to_column(timestamp).cast("date")
    if grain == "week":
        week_number = floor((dayofyear(day) + 6 - weekday(day)) / 7).cast("string")
        return concat(date_format(day, "yyyy-"), lpad(week_number, 2, "0"))
    return date_format(day, "yyyy-MM-dd" if grain == "day" else "yyyy-MM")


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(to_column(timestamp)))


def month_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the month."""
    return date_format(to_column(timestamp), "MMMM")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-ddTHH:mm:ss`` format; null if invalid."""
    text = to_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_full_timestamp(text: ColumnOrName) -> Column:
    """Parse a date and time with at least second precision and an optional offset; null if invalid.

    A plain cast would accept partial input, reading ``08:00`` as today and ``2020`` as January 1.
    """
    text = to_column(text)
    return when(text.rlike(_FULL_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def from_epoch(epoch_time: ColumnOrName, unit: str = "ms") -> Column:
    """Convert an epoch value in ``s`` or ``ms`` to a timestamp, floored to whole seconds."""
    return timestamp_seconds(floor(to_column(epoch_time) / _TICKS_PER_SECOND[unit]))


def round_to_minute(timestamp: ColumnOrName) -> Column:
    """Round half-to-even to the nearest minute, ignoring fractional seconds."""
    return timestamp_seconds(
        rint(unix_seconds(to_column(timestamp)) / 60).cast("bigint") * 60
    )


def elapsed_seconds(
    start: ColumnOrName, end: ColumnOrName, wrap_day: bool = False
) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated towards zero.

    ``wrap_day`` takes the result modulo 24 hours, so -60 seconds becomes 86,340.
    """
    micros = unix_micros(to_column(end)) - unix_micros(to_column(start))
    seconds = call_function("div", micros, lit(1_000_000))
    return pmod(seconds, lit(86_400)) if wrap_day else seconds


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC, not as system local time."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_millis(dt: datetime) -> int:
    """Return the whole milliseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def check_period(start: datetime | None, end: datetime | None) -> None:
    """Validate that each bound is a datetime or None, and that ``start`` is not after ``end``."""
    for bound in (start, end):
        if bound is not None and not isinstance(bound, datetime):
            raise TypeError(f"expected a datetime or None, got {bound!r}")
    if start is not None and end is not None and as_utc(start) > as_utc(end):
        raise ValueError(f"the range starts at {start}, after its end {end}")


def in_period(
    timestamp: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is within an inclusive range; ``None`` means unbounded."""
    check_period(start, end)
    return in_range(timestamp, start and as_utc(start), end and as_utc(end))


def in_epoch_period(
    millis: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Like ``in_period`` on ``from_epoch(millis)``, using the raw column for predicate pushdown."""
    check_period(start, end)
    second = timedelta(seconds=1)
    start_ms = None if start is None else -((_EPOCH - as_utc(start)) // second) * 1000
    end_ms = None if end is None else (as_utc(end) - _EPOCH) // second * 1000 + 999
    return in_range(millis, start_ms, end_ms)
