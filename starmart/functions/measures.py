"""Column expressions for exact monetary sums, ratios and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum, try_divide

MONEY = "decimal(38,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return to_money(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division rounds to six places. Division by zero is null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def log_bucket(column: str, buckets_per_log_unit: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in the column's value."""
    value = col(column).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * buckets_per_log_unit)
