"""Merge-on-read tables whose upsert cost scales with the changed rows rather than table size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.operators.versions import get_latest_per_key
from starmart.sources.warehouse import WriteTransaction, Snapshot

CHANGE_NUMBER = "change_no"

# Compact a folder with all newer ones once they hold this many times its row count.
_MERGE_RATIO = 3


@dataclass(frozen=True)
class ChangeLog:
    """A table that appends changed rows with a CHANGE_NUMBER; the latest row per key is current.

    Size-tiered compaction merges small recent folders often and large old ones rarely, so both the
    rewrites per row and the stored versions per key grow only logarithmically.
    """

    table: str
    keys: tuple[str, ...]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(snapshot.table(self.table)).drop(CHANGE_NUMBER)

    def upsert(self, txn: WriteTransaction, changes: DataFrame) -> None:
        """Upsert `changes`, which must have one row per key, and compact the log if needed."""
        metadata = txn.notes.setdefault(f"{self.table}.log", {"changes": 0, "rows": {}})
        metadata["changes"] += 1
        change_number = lit(metadata["changes"]).cast("bigint")
        txn.append(self.table, changes.select(change_number.alias(CHANGE_NUMBER), "*"))

        paths, newer_row_count, to_compact = txn.paths(self.table), 0, []
        for index, path in reversed(list(enumerate(paths))):
            if path not in metadata["rows"]:
                metadata["rows"][path] = txn.scan(self.table, [path]).count()
            if (
                paths[index + 1 :]
                and newer_row_count >= _MERGE_RATIO * metadata["rows"][path]
            ):
                to_compact = paths[index:]
            newer_row_count += metadata["rows"][path]
        if to_compact:
            txn.append(self.table, self._current(txn.detach(self.table, to_compact)))
        metadata["rows"] = {
            path: metadata["rows"][path] for path in paths if path not in to_compact
        }

    def _current(self, log: DataFrame) -> DataFrame:
        return get_latest_per_key(log, self.keys, log.columns).select(log.columns)
