"""Per-table sequences for appending rows with consecutive surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.keys import get_max_key, with_identity
from starmart.sources.warehouse import WriteTransaction


def get_high_water_mark(txn: WriteTransaction, table: str, key: str) -> int:
    """Return the highest key the table contains or is known to have contained, or 0 if none.

    The value is cached with the table's latest folder, and the table is only rescanned when that
    folder changes.
    """
    if table not in txn:
        return 0
    cached_paths, cached_max = txn.notes.get(f"{table}.last_key", (None, None))
    if cached_paths == txn.paths(table)[-1:]:
        return cached_max
    current_max = get_max_key(txn.table(table), key)
    return _record_high_water_mark(
        txn, table, current_max if cached_max is None else max(current_max, cached_max)
    )


def append_with_surrogate_keys(
    txn: WriteTransaction, table: str, df: DataFrame, key: str
) -> DataFrame:
    """Append rows with consecutive keys following the high-water mark, and return them."""
    high_water_mark = get_high_water_mark(txn, table, key)
    appended = txn.append(table, with_identity(df, key, high_water_mark))
    _record_high_water_mark(txn, table, high_water_mark + appended.count())
    return appended


def _record_high_water_mark(
    txn: WriteTransaction, table: str, high_water_mark: int
) -> int:
    txn.notes[f"{table}.last_key"] = (txn.paths(table)[-1:], high_water_mark)
    return high_water_mark
