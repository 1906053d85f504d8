"""Multi-column predicates and row hashes."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, xxhash64


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (isnull(name) for name in columns), lit(False))


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit row hash. Unlike plain `xxhash64`, (a, null) and (null, a) differ."""
    return xxhash64(*(expr for name in columns for expr in (col(name), isnull(name))))
