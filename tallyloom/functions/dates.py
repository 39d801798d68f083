"""Calendar expressions for DATE and TIMESTAMP_NTZ columns. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_format,
    date_sub,
    dayofyear,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    next_day,
    sequence,
    to_date,
    trunc,
    try_to_date,
    when,
    year,
)

from tallyloom.functions.columns import Expression, as_column


def day_start(day: date) -> Column:
    """Return the start of the day as a TIMESTAMP_NTZ literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def parse_short_date(text: Expression) -> Column:
    """Parse a d/M/yy string as a date in 2000-2099, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A\d\d?/\d\d?/\d\d\z"), try_to_date(text, "d/M/yy"))


def parse_timestamp(text: Expression) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss string as TIMESTAMP_NTZ, returning null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def simple_week_number(day: Expression) -> Column:
    """Return the week of the year, where week 1 is 1 to 7 January regardless of weekday."""
    return ceil(dayofyear(as_column(day)) / 7).cast("int")


def hour_start(timestamp: Expression) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Expression, first_weekday: str = "Monday") -> Column:
    """Return the start date of the week."""
    return date_sub(next_day(to_date(as_column(timestamp)), first_weekday), 7)


def month_start(timestamp: Expression) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(as_column(timestamp)), "month")


def month_label(timestamp: Expression) -> Column:
    """Format the month as yyyy-MM."""
    return date_format(to_date(as_column(timestamp)), "yyyy-MM")


def weekday_name(timestamp: Expression) -> Column:
    """Return the full weekday name, 'Monday' to 'Sunday'."""
    return date_format(to_date(as_column(timestamp)), "EEEE")


def calendar_months_between(start: Expression, end: Expression) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    start, end = as_column(start), as_column(end)
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def monthly_dates(start: Expression, end: Expression) -> Column:
    """Return an array of dates at monthly intervals from `start` through `end`, or null if `end` is before `start`.

    In shorter months the day is clamped to month end; later months use the original day again.
    """
    start = as_column(start).cast("timestamp_ntz")
    end = as_column(end).cast("timestamp_ntz")
    return when(
        start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")).cast("array<date>")
    )


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
