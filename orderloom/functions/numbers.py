"""Exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

# Data type of monetary totals in every report, regardless of how often they are re-aggregated.
MONEY_TOTAL = "decimal(22,2)"


def rounded_ratio_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Return SQL for the exact quotient, rounded half away from zero; null if the denominator is 0.

    `avg` and `/` on decimals already round, and double rounding turns 1.0049998 into 1.01. Instead,
    the quotient is truncated to `scale` + 1 decimal places, which can't change the rounded result.
    """
    multiplier = 10 ** (scale + 1)
    scaled_quotient = f"CAST({numerator} AS DECIMAL(33,6)) * {multiplier} DIV nullif({denominator}, 0)"
    return f"CAST(({scaled_quotient}) * 0.{'0' * scale}1BD AS DECIMAL({precision},{scale}))"


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_total(amount: Column | str) -> Column:
    """Sum an amount, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def share(condition: Column | str) -> Column:
    """Return the fraction of rows in a group that meet a condition, treating null as false."""
    return count_if(condition) / count("*")
