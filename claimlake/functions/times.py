"""Date, duration and age helpers. All calculations use UTC, regardless of the session time zone."""

import os
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
DAYS_PER_YEAR = 365.25

# Environment variable that sets the default as-of time (ISO-8601), making job results reproducible.
RUN_TIME_VARIABLE = "CLAIMLAKE_AS_OF"


def run_time(as_of: datetime | None = None) -> datetime:
    """Resolve a job's as-of time from ``as_of``, falling back to ``CLAIMLAKE_AS_OF`` and then the current time."""
    env_as_of = os.environ.get(RUN_TIME_VARIABLE)
    return to_utc(
        as_of
        or (
            datetime.fromisoformat(env_as_of)
            if env_as_of
            else datetime.now(timezone.utc)
        )
    )


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def instant(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(dt))


def whole_periods(micros: Column, period_micros: int) -> Column:
    """Floor-divide a duration by a period, both in microseconds. Negative durations also round down."""
    return ((micros - F.pmod(micros, F.lit(period_micros))) / period_micros).cast(
        "bigint"
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps: 23:00 to 01:00 is 0 days, not 1."""
    return whole_periods(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_DAY)


def stay_days(start: Column, end: Column) -> Column:
    """Return the length of stay in whole days, or 0 if the stay is still open or ends before it starts."""
    return F.greatest(elapsed_days(start, end), F.lit(0))


def age_years(born: Column, at: Column) -> Column:
    """Return age as elapsed days divided by the mean year length, truncated. This is not calendar age."""
    return (elapsed_days(born, at) / DAYS_PER_YEAR).cast("bigint")


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        whole_periods(F.unix_micros(time), MICROS_PER_DAY).cast("int")
    )


def year_month(time: Column) -> Column:
    """Format the UTC month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_date(time), "yyyy-MM")


def month_number(time: Column) -> Column:
    """Return the UTC month of a timestamp as months since January 1970, so that months can be subtracted."""
    date = utc_date(time)
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_label(epoch_month: Column) -> Column:
    """Format a ``month_number`` as ``YYYY-MM``."""
    return F.date_format(
        F.add_months(F.date_from_unix_date(F.lit(0)), epoch_month), "yyyy-MM"
    )
