"""Link matching rows within bounded groups and label the resulting graph's connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, temporary_tables

EDGE_SCHEMA = "node bigint, root bigint"

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_spanning_edges(
    df: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    *sort_cols: Column,
) -> DataFrame:
    """Return edges (`EDGE_SCHEMA`) with the same connectivity as the matching pairs within groups.

    `df` has numeric `group` and `node` columns, and each group must fit in a single task.
    `make_predicate` takes a batch of complete groups and returns a predicate on two arrays of row
    indices. Already connected rows are skipped, so a group of near-duplicates costs one comparison
    per row. Each row emits at most one edge, pointing to the first connected row by `sort_cols`.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            yield _build_spanning_forest(
                batch["group"].to_numpy(),
                batch["node"].to_numpy(),
                make_predicate(batch),
            )
        pa.default_memory_pool().release_unused()

    return (
        df.repartition("group")
        .sortWithinPartitions("group", *sort_cols)
        .mapInArrow(link_partition, EDGE_SCHEMA)
    )


def find_component_roots(
    links: DataFrame, edges_per_batch: int = 1_000_000
) -> DataFrame:
    """Return each linked `node` with the smallest node in its connected component as `root`.

    Each task first runs union-find locally on about `edges_per_batch` edges (16 MB by default) at a
    time. Nodes with multiple local roots define edges between those roots. Graph contraction over
    these edges then merges the roots, in fewer passes than contracting the full graph would take.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_resolve_roots, _coalesce_batches(batches, edges_per_batch))

    with temporary_tables(links.sparkSession) as save_result:
        links = materialize(links.filter("node != root"), "links")
        local_roots = materialize(
            links.mapInArrow(resolve_partition, EDGE_SCHEMA), "stars"
        )
        nodes = materialize(
            local_roots.groupBy("node").agg(F.min("root").alias("least")), "nodes"
        )
        root_edges = lookup_join(local_roots, nodes, ["node"]).select("root", "least")
        components = connected_components(root_edges).toDF("least", "component")
        global_roots = components.groupBy("component").agg(F.min("least").alias("root"))
        root_mapping = materialize(
            lookup_join(components, global_roots, ["component"]), "moves"
        )
        root = coalesce("root", "least").alias("root")
        return save_result(
            lookup_join(nodes, root_mapping, ["least"], "left").select("node", root),
            "components",
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least `min_rows` rows each. The last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        if last_group_start := np.searchsorted(groups, groups[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _build_spanning_forest(
    groups: np.ndarray, nodes: np.ndarray, is_linked: PairPredicate
) -> pa.RecordBatch:
    """Build node-to-root edges. Step n compares each group's nth row with later unconnected rows."""
    _, first_indices, inverse = np.unique(nodes, return_index=True, return_inverse=True)
    roots = first_indices[inverse]
    group_starts = np.searchsorted(groups, groups)
    remaining = np.arange(len(groups))
    for step in count():
        remaining = remaining[remaining > group_starts[remaining] + step]
        if not len(remaining):
            break
        candidates = remaining[
            roots[group_starts[remaining] + step] != roots[remaining]
        ]
        if len(candidates):
            matches = candidates[is_linked(group_starts[candidates] + step, candidates)]
            roots = _union_pairs(roots, group_starts[matches] + step, matches)
    non_root_indices = first_indices[roots[first_indices] != first_indices]
    return pa.record_batch(
        {"node": nodes[non_root_indices], "root": nodes[roots[non_root_indices]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find, using the smallest item of each set as its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _resolve_roots(links: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.stack([column.to_numpy() for column in links.columns])
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    roots = _union_pairs(np.arange(len(nodes)), *inverse.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
