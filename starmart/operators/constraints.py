"""Query-based primary and foreign key validation, since Parquet cannot declare constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from starmart.errors import ConstraintViolation
from starmart.functions.casts import too_long
from starmart.operators.joins import lookup_join


def get_example_violation(violations: DataFrame) -> Row | None:
    """Return the violation with the smallest value in the first column, or None if there are none.

    The input is usually empty, and a plain `first` would then scan it in successively larger
    batches of tasks.
    """
    return violations.orderBy(violations.columns[0]).first()


def find_key_violations(key: str, **sources: DataFrame) -> DataFrame:
    """Find keys that are null ('missing') or duplicated ('repeated') in the union of `sources`.

    Each source name becomes a column holding that source's row count for the key.
    """
    tagged = (df.select(key, lit(name).alias("part")) for name, df in sources.items())
    keys = reduce(DataFrame.union, tagged)
    violation = when(isnull(key), "missing").when(count("*") > 1, "repeated")
    counts = [count_if(col("part") == name).alias(name) for name in sources]
    return (
        keys.groupBy(key)
        .agg(violation.alias("problem"), *counts)
        .dropna(subset="problem")
    )


def find_orphans(
    child: DataFrame, parents: Mapping[str, DataFrame], *id_cols: str
) -> DataFrame:
    """Return one row per child row and non-null foreign key that has no matching parent.

    `parents` maps each key column to its parent table. The result has the child's `id_cols`,
    constraint_name (fk_date for date_key) and missing_key. The child is scanned once for all keys.
    """
    joined, orphan_keys = _join_parents(child, parents)
    violations = [key.alias(name) for name, key in orphan_keys.items()]
    unpivoted = joined.unpivot(
        list(id_cols), violations, "constraint_name", "missing_key"
    )
    return unpivoted.dropna(subset="missing_key")


def with_first_violation(
    df: DataFrame,
    max_bytes: Mapping[str, int],
    types: Mapping[str, str] | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a `problem` column with the first constraint each row violates. Nulls pass all checks.

    The value is 'too_long' for a string over its limit in `max_bytes`, 'too_large' for a value that
    cannot be cast to its type in `types`, or a foreign key constraint name as in `find_orphans`.
    """
    joined, orphan_keys = _join_parents(df, parents or {})
    bounded_cols = [name for name in df.columns if name in max_bytes]
    checks = [
        when(too_long(col(name), max_bytes[name]), "too_long") for name in bounded_cols
    ]
    checks += [
        when(isnotnull(name) & col(name).try_cast(data_type).isNull(), "too_large")
        for name, data_type in (types or {}).items()
    ]
    checks += [when(key.isNotNull(), name) for name, key in orphan_keys.items()]
    first_violation = coalesce(*checks, lit(None).cast("string"))
    return joined.select(*df.columns, first_violation.alias("problem"))


def require_primary_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise unless each integer key column is non-null and unique in the table it maps to.

    Keys are packed into 64-bit masks before the shuffle. Generated keys are consecutive, so this
    shuffles one row per 64 keys. A mask with fewer set bits than rows means a duplicate or a null.
    """
    tagged = (
        table.select(lit(key).alias("name"), col(key).cast("bigint").alias("key"))
        for key, table in tables.items()
    )
    is_valid = expr("bit_count(bit_or(shiftleft(1L, int(key & 63)))) <=> count(*)")
    masks = reduce(DataFrame.union, tagged).groupBy("name", shiftright("key", 6))
    violation = get_example_violation(
        masks.agg(is_valid.alias("is_sound")).filter("NOT is_sound")
    )
    if violation is not None:
        value, reason, _ = get_example_violation(
            find_key_violations(violation.name, rows=tables[violation.name])
        )
        raise ConstraintViolation(f"primary key {violation.name} = {value} is {reason}")


def require_foreign_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> None:
    """Raise unless every non-null foreign key in `child` exists in its parent table."""
    orphan = get_example_violation(find_orphans(child, parents))
    if orphan is not None:
        raise ConstraintViolation(
            f"{orphan.constraint_name}: {orphan.missing_key} has no parent"
        )


def constraint_name(key: str) -> str:
    """Return the foreign key constraint name for a column, e.g. fk_date for date_key."""
    return f"fk_{key.removesuffix('_key')}"


def _join_parents(
    child: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `child` left-joined to its parents, and orphan key expressions by constraint name."""
    joined, orphan_keys = child, {}
    for key, parent in parents.items():
        parent_keys = parent.select(key, lit(True).alias(f"_has_{key}"))
        joined = lookup_join(joined, parent_keys, [key], "left", profile=child)
        orphan_keys[constraint_name(key)] = when(isnull(f"_has_{key}"), col(key))
    return joined, orphan_keys
