"""Wall-clock arithmetic on timestamps without time zone, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc

from orderloom.functions.numbers import rounded_ratio_sql

SECONDS_PER_DAY = 86_400


def seconds_between_sql(start: str, end: str) -> str:
    """Return SQL for `end` minus `start` in seconds, with microsecond precision."""
    return f"CAST({end} - {start} AS DECIMAL(18,6))"


def mean_days_sql(total_seconds: str, count: str) -> str:
    """Return SQL for the mean duration in days, to one decimal place; null if `count` is 0."""
    return rounded_ratio_sql(total_seconds, f"{count} * {SECONDS_PER_DAY}", 12, 1)


def seconds_between(start: str, end: str) -> Column:
    """Return column `end` minus column `start` in seconds, as an exact decimal."""
    return expr(seconds_between_sql(start, end))


def days_between(start: str, end: str) -> Column:
    """Return column `end` minus column `start` in days, as a double."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def date_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(date_of(timestamp_col), "month")
