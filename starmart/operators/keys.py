"""Surrogate key generation without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    try_add,
)

from starmart.functions.arrays import constant_array
from starmart.sources.scratch import materialize

# `monotonically_increasing_id` uses this many low bits for the row index, below the partition ID.
_ROW_BITS = 33


def with_identity(
    rows: DataFrame, key: str, after: int = 0, order_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend an identity column `key` with consecutive values starting at `after` + 1.

    Rows are materialized with their index within the partition, and each key is that index plus
    the partition's offset. Only one count per partition is collected. This needs no shuffle of the
    rows, adds no skew however many rows are equal, and is stable across task retries. With
    `order_by`, keys follow those columns (nulls last), so they are also reproducible across runs.

    Raises ValueError if the input already has a `key` column.
    """
    if key in rows.columns:
        raise ValueError(f"{key} is always generated and cannot be supplied")
    if order_by:
        rows = rows.orderBy(*(asc_nulls_last(name) for name in order_by))
    materialized = materialize(
        rows.select(monotonically_increasing_id().alias(key), "*"), "unkeyed"
    )

    partition_id = shiftright(key, _ROW_BITS).cast("int")
    row_index = col(key) % 2**_ROW_BITS
    first_key = lit(after + 1)
    if len(materialized.inputFiles()) > 1:
        row_counts = dict(materialized.groupBy(partition_id).count().collect())
        preceding_counts = (
            row_counts.get(i, 0) for i in range(max(row_counts, default=0))
        )
        first_key = get(
            constant_array(
                [*accumulate(preceding_counts, initial=after + 1)], "bigint"
            ),
            partition_id,
        )
    return materialized.withColumn(key, first_key + row_index)


def with_unique_key(
    rows: DataFrame, key: str, stored: DataFrame | None = None
) -> DataFrame:
    """Prepend a column `key` with unique positive values greater than every key in `stored`.

    Each partition allocates from its own range, like a database sequence cached per session. This
    leaves gaps but avoids the extra pass of `with_identity`. Keys are only stable once written, so
    write the result once and read the keys back from the output. A retried task overwrites its
    whole file and reuses its range, so keys stay unique after executor loss. A table has room for
    a billion such ranges; beyond that the job fails, and a rebuild removes the gaps.
    """
    first_key = lit(1)
    if stored is not None:
        first_key = stored.agg(greatest(F.max(key), lit(0)) + 1).scalar()
    generated_key = try_add(first_key, monotonically_increasing_id())
    return rows.select(
        coalesce(generated_key, raise_error(f"{key} is used up")).alias(key), "*"
    )


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the maximum key in the table, or 0 if there is none."""
    return table.agg(coalesce(F.max(key), lit(0))).first()[0]
