"""Timestamp, time-of-day and week helpers. All results are independent of the session time zone."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    from_utc_timestamp,
    lit,
    nullif,
    pmod,
    raise_error,
    regexp_extract,
    unix_seconds,
    when,
)

TIMES_OF_DAY = ("morning", "afternoon", "night")
WEEK = timedelta(days=7)

_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_TIMESTAMP_PATTERN = r"\A\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"


@dataclass(frozen=True)
class Dayparts:
    """Inclusive hour ranges for morning and afternoon in time zone ``zone``. All other hours are night."""

    morning: Sequence[int] = (10, 17)
    afternoon: Sequence[int] = (18, 23)
    zone: str = "UTC"

    def to_json(self) -> str:
        """Serialize to JSON, which tables use to record the dayparts they were built with."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Dayparts":
        """Deserialize the output of ``to_json``."""
        return cls(**json.loads(text))


STANDARD_DAYPARTS = Dayparts()


def time_bucket(
    played_at: Column | str, dayparts: Dayparts = STANDARD_DAYPARTS
) -> Column:
    """Bucket a play timestamp into MORNING, AFTERNOON or NIGHT. Null timestamps map to NIGHT."""
    local_seconds = unix_seconds(from_utc_timestamp(played_at, dayparts.zone))
    hour = floor(pmod(local_seconds, lit(86400)) / 3600)
    return (
        when(hour.between(*dayparts.morning), "MORNING")
        .when(hour.between(*dayparts.afternoon), "AFTERNOON")
        .otherwise("NIGHT")
    )


def parse_iso_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse an ISO datetime string into a timestamp, assuming UTC unless it has an offset.

    Malformed input returns null, or fails the job when ``strict``. A plain cast is not enough: it
    uses the session time zone when there is no offset and fills in today's date for time-only strings.
    """
    date_part, hour_minute, seconds, offset = (
        coalesce(
            nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )
        for group, default in enumerate([None, "00:00", ":00", "Z"], start=1)
    )
    normalized = concat(date_part, lit("T"), hour_minute, seconds, offset)
    timestamp = (
        when(text.rlike(_UTC_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )
    if not strict:
        return timestamp
    parse_error = raise_error(concat(lit("Unreadable play time: "), text))
    return when(text.isNotNull(), coalesce(timestamp, parse_error))


def parse_utc_datetime(text: str) -> datetime:
    """Parse an ISO date or datetime parameter, assuming UTC unless it has an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def utc_instant(text: str) -> Column:
    """Return the result of ``parse_utc_datetime`` as a timestamp literal."""
    return lit(parse_utc_datetime(text))


def played_before(cutoff: str) -> Column:
    """Return whether ``played_at`` is null or earlier than ``cutoff``."""
    return col("played_at").isNull() | (col("played_at") < utc_instant(cutoff))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Sunday) of a timestamp's week in UTC."""
    day = utc_date(timestamp)
    return date_sub(day, dayofweek(day) - 1)


def weeks_between(first_week: str, last_week: str) -> list[date]:
    """Return the week start dates (Sundays) from ``first_week`` to ``last_week``, inclusive."""
    first = date.fromisoformat(first_week)
    last = date.fromisoformat(last_week)
    if first.isoweekday() != 7 or last.isoweekday() != 7 or last < first:
        raise ValueError(
            f"Expected two Sundays in order, got {first_week} and {last_week}."
        )
    return [first + offset * WEEK for offset in range((last - first) // WEEK + 1)]


def released_between(start: date, end: date) -> Column:
    """Return whether ``start <= release_date < end`` lexicographically, so "2025-06" sorts just before 1 June."""
    return (col("release_date") >= start.isoformat()) & (
        col("release_date") < end.isoformat()
    )


def release_week(weeks: Sequence[date]) -> Column:
    """Return the week containing ``release_date`` by string comparison, or null. ``weeks`` must be consecutive."""
    week_starts = lit([week.isoformat() for week in weeks])
    latest_week_start = array_max(
        F.filter(week_starts, lambda week_start: week_start <= col("release_date"))
    )
    return when(
        released_between(weeks[0], weeks[-1] + WEEK), latest_week_start.cast("date")
    )
