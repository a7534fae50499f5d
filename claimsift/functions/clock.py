"""Dates, instants and periods. Everything is in UTC, whatever the session's time zone."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_micros,
    transform,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
    year,
)

_MICROSECOND = timedelta(microseconds=1)
_SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_CANONICAL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)?({_TIMEZONE_PATTERN})\z"
)
_ISO_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d-\d\d|\d{4}|-W\d\d-[1-7]|W\d\d[1-7]|-?\d{3})"
_ISO_TIME_PATTERN = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_ISO_DATE_PATTERN})[T ]{_ISO_TIME_PATTERN}({_TIMEZONE_PATTERN})?\z"
)


def as_utc(moment: datetime) -> datetime:
    """``moment`` in UTC. A time without a zone is taken to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def default_to_now(moment: datetime | None) -> datetime:
    """``moment``, or the present if there is none."""
    return moment or datetime.now(timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """``moment`` as a timestamp literal."""
    return lit(as_utc(moment))


def utc_date_literal(moment: datetime) -> Column:
    """The UTC day of ``moment`` as a date literal."""
    return lit(as_utc(moment).date())


@dataclass(frozen=True)
class Period:
    """A stretch of time that includes both its ends."""

    start: datetime
    end: datetime

    @classmethod
    def last(cls, length: timedelta, now: datetime) -> "Period":
        """The period of the given length that ends at ``now``."""
        return cls(as_utc(now) - length, as_utc(now))

    @classmethod
    def today(cls, now: datetime) -> "Period":
        """From the last UTC midnight to ``now``."""
        end = as_utc(now)
        return cls(end.replace(hour=0, minute=0, second=0, microsecond=0), end)

    def covers(self, time_column: str) -> Column:
        """Whether a timestamp lies in the period."""
        return col(time_column).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def touches(self, day_column: str) -> Column:
        """Whether a UTC day overlaps the period."""
        return col(day_column).between(
            utc_date_literal(self.start), utc_date_literal(self.end)
        )


def to_utc_date(time: Column | str) -> Column:
    """The UTC day of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def utc_week_start(time: Column | str) -> Column:
    """The Monday of a timestamp's UTC week."""
    return trunc(to_utc_date(time), "week")


def utc_month_start(time: Column | str) -> Column:
    """The first day of a timestamp's UTC month."""
    return trunc(to_utc_date(time), "month")


def shifted(time: Column | str, by: timedelta) -> Column:
    """A timestamp moved by an exact duration, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(time) + by // _MICROSECOND)


def time_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """The signed, fractional number of ``unit`` between two timestamps."""
    return (unix_micros(end) - unix_micros(start)) / (unit // _MICROSECOND)


def parse_iso_date(text: Column) -> Column:
    """A real date written exactly YYYY-MM-DD, or null."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO 8601 date and time, or null. Without a zone the time is read as UTC.

    The form may be basic or extended, the date by month, week or day of the year. Minutes and
    seconds may be left out, and a fraction of a second may follow a comma.
    """
    # Inside an array function the rare forms are interpreted. As generated code they would make
    # the method that reads a message too long for the JVM to compile.
    rewritten = transform(array(text), _normalize_iso_timestamp)[0]
    return (
        when(~text.rlike(_CANONICAL_TIMESTAMP_PATTERN), rewritten)
        .otherwise(text)
        .try_cast("timestamp")
    )


def _normalize_iso_timestamp(text: Column) -> Column:
    day, hour, minute, second, fraction, zone = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in range(1, 7)
    )
    clock = concat_ws(":", hour, lpad(minute, 2, "0"), lpad(second, 2, "0"))
    subsecond = rpad(fraction, 6, "0")
    offset = regexp_replace(zone, "^$", "Z")
    return concat(
        _parse_any_iso_date(day).cast("string"),
        lit("T"),
        clock,
        lit("."),
        subsecond,
        offset,
    )


def _parse_any_iso_date(text: Column) -> Column:
    compact = replace(text, lit("-"))

    def number(start: int, digits: int) -> Column:
        return substring(compact, start, digits).try_cast("int")

    new_year = substring(compact, 1, 4).try_cast("date")
    by_week = trunc(new_year + 3, "week") + (7 * (number(6, 2) - 1) + number(8, 1) - 1)
    by_day = new_year + (number(5, 3) - 1)
    return (
        when(compact.contains("W"), when(weekofyear(by_week) == number(6, 2), by_week))
        .when(F.length(compact) == 7, when(year(by_day) == number(1, 4), by_day))
        .otherwise(
            parse_iso_date(regexp_replace(compact, r"(....)(..)(..)", "$1-$2-$3"))
        )
    )


def days_between(first: Column, second: Column) -> Column:
    """The signed number of days from the first date to the second."""
    return datediff(second, first).cast("bigint")
