"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from filmloom.functions import ColumnLike, to_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Number of days for which a release is considered recent.
RELEASE_WINDOW_DAYS = 7

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def readable_date(text: ColumnLike) -> Column:
    """Parse a ``YYYY-M-D`` string with optional zero padding; return null for anything else.

    A plain cast would also accept ``2024-12``, surrounding whitespace and a trailing time.
    """
    text = to_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def period_number(time: ColumnLike, period_micros: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    epoch = unix_micros(time)
    return call_function(
        "div", epoch - pmod(epoch, lit(period_micros)), lit(period_micros)
    )


def utc_date(time: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, MICROS_PER_DAY).cast("int"))


def midnight(day: ColumnLike) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(day).cast("long") * MICROS_PER_DAY)


def week_start(time: ColumnLike) -> Column:
    """Return the Monday of the week containing the timestamp."""
    day = utc_date(time)
    return date_sub(day, weekday(day))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def is_recent(
    release_date: ColumnLike, now: ColumnLike, days: int = RELEASE_WINDOW_DAYS
) -> Column:
    """Check if a date starts at most ``days`` before ``now``. Future dates count as recent.

    A date exactly ``days`` ago therefore qualifies only when ``now`` is exactly midnight.
    """
    return micros_between(midnight(release_date), now) <= days * MICROS_PER_DAY


def year_gap(year: ColumnLike, other_year: ColumnLike) -> Column:
    """Return the absolute difference between two years, or null if either is null."""
    return F.abs(to_column(year).cast("long") - to_column(other_year)).try_cast("int")


def date_array(dates: Sequence[date]) -> Column:
    """Build a literal array of dates, which may be empty."""
    return lit([day.isoformat() for day in dates]).cast("array<date>")
