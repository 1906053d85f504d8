"""Date parsing and calendar attributes that do not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    format_string,
    get,
    hour,
    lit,
    month,
    raise_error,
    regexp_replace,
    timestamp_add,
    trunc,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)
WEEKDAY_WIDTH = max(map(len, WEEKDAYS))

# Spark's cast alone would also accept "2024", a trailing time and the year 0.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a yyyy-M-d date with optional zero padding and no surrounding characters.

    Invalid input returns null, or fails the job if `strict` is set. Null input always returns null.
    """
    parsed_date = when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed_date
    parse_error = raise_error(concat(lit("not a valid date: "), text))
    return when(text.isNotNull(), coalesce(parsed_date, parse_error))


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date, or null if the key is invalid."""
    digits = format_string("%08d", key)
    return parse_date(regexp_replace(digits, r"\A(....)(..)(..)\z", "$1-$2-$3"))


def weekday_name(date: Column | str, pad: bool = True) -> Column:
    """Return the uppercase English weekday, space-padded to the longest name if `pad` is set."""
    names = [name.ljust(WEEKDAY_WIDTH) if pad else name for name in WEEKDAYS]
    return get(lit(names), weekday(date))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + month(date)


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds from 0001-01-01 to a TIMESTAMP_NTZ value."""
    return (timestamp - lit("0001-01-01").cast("timestamp_ntz")).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour. `date_trunc` would use the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp), midnight)
