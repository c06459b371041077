"""Date and time arithmetic on timezone-naive UTC timestamps.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, where a daylight-saving gap
shifts the result. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import TIME

# Sentinel valid_from and valid_to values for versions with no start or no end.
START_OF_TIME = datetime(1, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)

_EPOCH = datetime(1970, 1, 1)
_CANONICAL_UTC_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"
_ISO_8601 = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$"
_ISO_8601_BASIC = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_OFFSET = r":\d\d(\.\d+)?[+-]"
_MINUTES_BEFORE_ZONE = r"([T ]\d\d:\d\d)(?=[Z+-])"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(timezone.utc))


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def hour_range(start: date, end: date) -> list[datetime]:
    """Return every hour of the dates from ``start`` to ``end``, inclusive."""
    return [
        datetime.combine(day, time(hour))
        for day in date_range(start, end)
        for hour in range(24)
    ]


def instant(value: datetime | date) -> Column:
    """Build a timestamp literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    return F.lit(
        (as_utc(value) if isinstance(value, datetime) else value).isoformat()
    ).cast(TIME)


def to_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    day = to_date(timestamp)
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    """Add whole hours to a timestamp. Dates are treated as midnight."""
    return _to_column(timestamp).cast(TIME) + F.expr("INTERVAL 1 HOUR") * hours


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(to_date(timestamp), F.hour(timestamp))


def truncate_to_week(timestamp: Column | str) -> Column:
    """Truncate a timestamp to Monday 00:00 of its week."""
    return F.trunc(to_date(timestamp), "week").cast(TIME)


def epoch_hours(timestamp: Column | str) -> Column:
    """Return the hours since the Unix epoch, rounded down."""
    return F.unix_date(to_date(timestamp)).cast("long") * 24 + F.hour(timestamp)


def epoch_minutes(timestamp: Column | str) -> Column:
    """Return the minutes since the Unix epoch, rounded down."""
    return epoch_hours(timestamp) * 60 + F.minute(timestamp)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``: 00:59 to 01:01 is 1, and 01:01 to 01:59 is 0."""
    return epoch_hours(end) - epoch_hours(start)


def is_on_dates(column: str, dates: Collection[date | None]) -> Column:
    """Return whether a timestamp falls on one of the dates (None matches null). Uses ranges for predicate pushdown."""
    predicates = [f"{column} IS NULL" if None in dates else "false"]
    for _, run in groupby(
        enumerate(sorted(filter(None, set(dates)))),
        lambda pair: pair[1].toordinal() - pair[0],
    ):
        days = [day for _, day in run]
        predicates.append(
            f"{column} BETWEEN TIMESTAMP_NTZ '{days[0]}' AND TIMESTAMP_NTZ '{days[-1]} {time.max}'"
        )
    return F.expr(" OR ".join(predicates))


def parse_utc(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, returning null for any other input.

    The format is validated first because Spark's cast also accepts a bare year, or a bare time with today's date.
    """
    trimmed = F.trim(text)
    text = F.translate(
        F.regexp_replace(trimmed, _ISO_8601_BASIC, "$1-$2-$3T$4:$5:$6"), ",", "."
    )
    padded = F.regexp_replace(text, _MINUTES_BEFORE_ZONE, "$1:00")
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(padded.try_cast("timestamp_ltz")), instant(_EPOCH)
    )
    fallback = F.when(text.rlike(_OFFSET), utc_timestamp).otherwise(
        padded.try_cast(TIME)
    )
    return F.when(trimmed.rlike(_CANONICAL_UTC_PATTERN), trimmed.try_cast(TIME)).when(
        text.rlike(_ISO_8601), fallback
    )
