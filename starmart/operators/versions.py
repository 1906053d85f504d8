"""Latest-version selection and duplicate detection for idempotent loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starmart.functions.predicates import row_hash
from starmart.operators.joins import lookup_join
from starmart.sources.warehouse import WriteTransaction


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's latest row (nulls lowest), plus any `aggregates`.

    Uses an aggregation rather than a window so that hot keys are reduced before the shuffle.
    """
    sort_cols = [name for name in order_by if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_latest"), *aggregates
    )
    return grouped.select(
        *("_latest.*" if name == "_latest" else name for name in grouped.columns)
    )


def append_new_rows(txn: WriteTransaction, table: str, df: DataFrame) -> None:
    """Append only rows that are not already in the table, so reruns are idempotent."""
    if table in txn:
        df = lookup_join(
            df, txn.table(table).distinct(), df.columns, "anti", nulls_equal=True
        )
    txn.append(table, df)


def is_new_batch(txn: WriteTransaction, table: str, df: DataFrame) -> bool:
    """Return whether this exact batch, ignoring row order, is new to the table.

    Rows without a key cannot be deduplicated individually, so the batch is identified by its row
    count and checksum. A new batch is recorded in the transaction and counts as seen once that
    commits.
    """
    checksum_expr = F.sum(row_hash(df.columns).cast("decimal(20,0)"))
    row_count, checksum = df.agg(count("*"), checksum_expr).first()
    seen_batches = txn.notes.setdefault(f"{table}.deliveries", [])
    if f"{row_count}:{checksum}" in seen_batches:
        return False
    seen_batches.append(f"{row_count}:{checksum}")
    return True
