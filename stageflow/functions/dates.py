"""Calendar attributes, period labels and durations."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.schemas import HOURS
from stageflow.workflow import CALENDAR_END, CALENDAR_START

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def in_calendar(day: Column) -> Column:
    """Check whether a date falls within the reporting calendar."""
    return day.between(CALENDAR_START, CALENDAR_END)


def month_label(day: Column) -> Column:
    """Format a date as a month label, such as ``2024-03``."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column) -> Column:
    """Format a date as a quarter label, such as ``2024-Q3``."""
    return F.concat(F.year(day), F.lit("-Q"), F.quarter(day))


def week_label(day: Column) -> Column:
    """Format a date as its ISO week-year and week. For example, 2023-01-01 becomes ``2022-W52``."""
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), day),
        F.lit("-W"),
        F.lpad(F.weekofyear(day), 2, "0"),
    )


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(DAY_NAMES), F.weekday(day))


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar dimension columns. ``week`` is the ISO week, while ``year`` is the calendar year."""
    return {
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
        "month_year": month_label(day),
        "quarter": F.concat(F.lit("Q"), F.quarter(day)),
        "week": F.weekofyear(day),
        "day_of_week": day_name(day),
    }


def stage_duration(start: Column, closed: Column) -> Column:
    """Return the signed hours between two dates, or null if either is null or the result overflows ``HOURS``."""
    return (F.datediff(closed, start).cast("bigint") * 24).try_cast(HOURS)
