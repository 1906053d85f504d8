"""Near-duplicate document detection using bottom-k MinHash sketches and exact Jaccard similarity.

1. Collapse documents with identical shingle sets into one equivalence class, so exact duplicates
   add no further cost.
2. Build an inverted index on the retained hash values to find overlapping sketches. Each class is
   indexed only under its rarest values, enough to find every possible match (prefix filtering).
3. Within each posting list, filter pairs by a bitmap bound on their overlap, then by the Jaccard
   estimate from the union sketch. Classes that remain connected form a neighbourhood, and only
   their shingle sets are recomputed.
4. Within each neighbourhood, verify edges with exact Jaccard similarity on the full sets.

Each step emits only spanning edges rather than all pairs in a group, and none drops a candidate.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starmart.functions.arrays import unrolled_array
from starmart.llm.bottom_k import SimilarityConfig
from starmart.llm.linking import (
    PairPredicate,
    find_component_roots,
    find_spanning_edges,
)
from starmart.llm.texts import list_array, apply_text_udf, struct_array
from starmart.operators.joins import lookup_join
from starmart.session import session_settings, shuffle_partitions
from starmart.sources.scratch import materialize, temporary_tables

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, retained array<bigint>"
_CLASS_KEY = ["node", "variant"]
_BITMAP_WORDS = 4

# Fixed weight added to each set's shingle count, which also bounds the number of sets per block.
_SET_OVERHEAD = 200
_MIN_BLOCK_SHINGLES = 20_000

# Broadcasting this many ids (about 100 MB) is cheaper than shuffling all the texts.
_MAX_BROADCAST_IDS = 2_000_000

# Every step is materialized, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    list_size: int = 1000,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Assign each row of `docs` (integer doc_id, text) to a group of near-duplicates.

    Returns doc_id, n_shingles, component_id and kept. component_id is the smallest doc_id in the
    connected component, and that document is the one kept. Rows with a null id, a null text or no
    words match nothing and are kept. Rows that share a doc_id are treated as one document with the
    edges of all its texts. Other columns are ignored, and empty input gives an empty result.

    `list_size` and `block_shingles` limit how much of one group a task holds and never change the
    result: longer posting lists skip the estimate, and larger neighbourhoods are verified in blocks.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as persist_result:
        sketches = materialize(_compute_sketches(texts, similarity), "sketches")
        classes = materialize(_build_equivalence_classes(sketches), "classes")
        entries = materialize(_build_index_entries(classes, similarity), "entries")
        neighbours = find_component_roots(
            _find_candidate_edges(entries, similarity, list_size)
        )
        members = materialize(
            _build_shingle_sets(texts, entries, neighbours, similarity), "members"
        )
        components = find_component_roots(
            _find_verified_edges(members, similarity, block_shingles)
        )

        duplicate_classes = classes.join(components, "node", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        labels = duplicate_classes.select(
            "fingerprint", coalesce("root", "node").alias("root")
        )
        component_id = coalesce("root", "doc_id")
        groups = lookup_join(
            sketches.drop("retained"), labels, ["fingerprint"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return persist_result(groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of the documents kept by `near_duplicate_groups`, with all their columns."""
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = _materialize_and_maybe_broadcast(
        groups.filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _materialize_and_maybe_broadcast(ids: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join with wide rows, and broadcast it if it is small."""
    materialized = materialize(ids, "ids")
    return (
        broadcast(materialized)
        if materialized.count() <= _MAX_BROADCAST_IDS
        else materialized
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> pa.Array:
        shingle_sets = similarity.shingle_sets(batch)
        return struct_array(
            {
                "n_shingles": np.fromiter(map(len, shingle_sets), np.int64),
                "fingerprint": pa.array(
                    [xxh3_128_digest(values) for values in shingle_sets], pa.binary()
                ),
                "retained": list_array(
                    [values[: similarity.sketch_size] for values in shingle_sets]
                ),
            }
        )

    sketches = texts.select(
        "doc_id", apply_text_udf(sketch_batch, _SKETCH_SCHEMA, "text").alias("sketch")
    )
    valid_fingerprint = expr(
        "if(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)"
    )
    return sketches.select("doc_id", "sketch.*").withColumn(
        "fingerprint", valid_fingerprint
    )


def _build_equivalence_classes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set. `node` is its minimum doc_id, which variants may share."""
    return (
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "retained")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .withColumn("variant", F.hash("fingerprint"))
    )


def _build_index_entries(classes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the classes that may have a match, with their sketch and the `values` to index them by.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under any global ordering, two
    sketches that share m values still overlap after dropping the last m - 1 of each. Ordering by
    frequency keeps common phrases out of the index. `bitmap` marks the values that also occur in
    another sketch, and `spare` is how many of those a match may be missing.
    """
    retained = classes.select(*_CLASS_KEY, explode("retained").alias("value"))
    frequencies = materialize(
        retained.groupBy("value").count().filter("count > 1"), "frequencies"
    )
    bitmap_word_sql = (
        f"bit_or(if(value div 64 % {_BITMAP_WORDS} = {{}}, 1L << int(value % 64), 0))"
    )
    shared_values = (
        lookup_join(retained, frequencies, ["value"])
        .repartition(*_CLASS_KEY)
        .groupBy(_CLASS_KEY)
        .agg(
            sort_array(collect_list(struct("count", "value"))).alias("by_rarity"),
            unrolled_array(bitmap_word_sql, _BITMAP_WORDS).alias("bitmap"),
            F.sum(log("count")).alias("typicality"),
        )
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    overlap = expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")
    union_fits = col("n_shingles") * denominator <= similarity.sketch_size * numerator
    min_shared = when(union_fits, overlap).otherwise(
        least(overlap, lit(similarity.least_shared))
    )
    prefix_length = (size("by_rarity") - min_shared + 1).cast("int")
    return (
        shared_values.join(classes, _CLASS_KEY)
        .filter(prefix_length > 0)
        .select(
            "node",
            col("retained").cast("array<float>").alias("sketch"),
            F.slice("by_rarity.value", 1, prefix_length).alias("values"),
            "bitmap",
            (prefix_length - 1).alias("spare"),
            (col("typicality") + log("copies")).alias("typicality"),
        )
    )


def _find_candidate_edges(
    entries: DataFrame, similarity: SimilarityConfig, list_size: int
) -> DataFrame:
    """Return spanning edges over the pairs that the Jaccard estimate does not rule out.

    Most classes share a posting list only by chance, so the lists are scanned twice: first with
    each sketch's bitmap, which bounds the overlap, then with the sketches of the classes that pass.
    """

    def make_sketch_predicate(batch: pa.RecordBatch) -> PairPredicate:
        sketches = similarity.sketch_matrix(batch["sketch"])
        return lambda left, right: similarity.may_link(sketches[left], sketches[right])

    def to_postings(df: DataFrame) -> DataFrame:
        return df.withColumn("group", explode("values"))

    def get_short_list_postings(df: DataFrame, *extra_cols: str) -> DataFrame:
        postings = to_postings(df).select("node", "group", *extra_cols)
        return lookup_join(
            postings, long_lists, ["group"], "anti", profile=to_postings(entries)
        )

    root = when(count("*") > list_size, F.min("node")).alias("root")
    long_lists = materialize(
        to_postings(entries).groupBy("group").agg(root).dropna(), "lists"
    )
    overlaps = find_spanning_edges(
        get_short_list_postings(entries, "bitmap", "spare"), _make_overlap_predicate
    )
    candidates = _materialize_and_maybe_broadcast(
        overlaps.selectExpr("explode(array(node, root)) AS node").distinct()
    )
    sketch_edges = find_spanning_edges(
        get_short_list_postings(entries.join(candidates, "node"), "sketch"),
        make_sketch_predicate,
    )
    unfiltered_edges = lookup_join(
        to_postings(entries).select("node", "group"), long_lists, ["group"]
    )
    return sketch_edges.union(unfiltered_edges.select("node", "root"))


def _make_overlap_predicate(batch: pa.RecordBatch) -> PairPredicate:
    """Build the bitmap filter. Each bit set on only one side counts against that side's `spare`."""
    bitmaps = (
        batch["bitmap"].flatten().to_numpy().view(np.uint64).reshape(-1, _BITMAP_WORDS)
    )
    max_missing = batch["spare"].to_numpy()

    def is_within_bound(source: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(bitmaps[source] & ~bitmaps[other]).sum(axis=1)
            <= max_missing[source]
        )

    return lambda left, right: is_within_bound(left, right) & is_within_bound(
        right, left
    )


def _build_shingle_sets(
    texts: DataFrame,
    entries: DataFrame,
    neighbours: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    def shingle_batch(batch: list[bytes]) -> pa.Array:
        return list_array(similarity.shingle_sets(batch))

    typicality = entries.groupBy("node").agg(F.max("typicality").alias("typicality"))
    candidates = _materialize_and_maybe_broadcast(
        neighbours.toDF("node", "neighbourhood").join(typicality, "node")
    )
    return (
        texts.toDF("node", "text")
        .join(candidates, "node")
        .distinct()
        .withColumn("shingles", apply_text_udf(shingle_batch, "array<bigint>", "text"))
        .withColumn("weight", size("shingles") + _SET_OVERHEAD)
        .drop("text")
    )


def _find_verified_edges(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return edges, verified by exact Jaccard, that span each neighbourhood's true components.

    A neighbourhood too large for one task is hash-partitioned into blocks, and its most typical
    member (the hub) is replicated to each. Members that connect to the hub within their block need
    no cross-block comparison with each other. Only the rest are replicated to the other blocks.
    """
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    weight_per_task = total_weight / shuffle_partitions(members.sparkSession)
    num_blocks = ceil(
        F.sum("weight") / min(max(weight_per_task, _MIN_BLOCK_SHINGLES), block_shingles)
    )
    make_predicate = partial(_make_jaccard_predicate, similarity)

    layout = members.groupBy("neighbourhood").agg(
        num_blocks.alias("blocks"), max_by("node", "typicality").alias("hub")
    )
    partitioned = lookup_join(members, materialize(layout, "layout"), ["neighbourhood"])
    partitioned = partitioned.withColumn("home", pmod(xxhash64("node"), "blocks"))
    is_hub = col("node") == col("hub")
    block_members = partitioned.withColumn(
        "block", explode(when(is_hub, _index_range("blocks")).otherwise(array("home")))
    )
    local_edges = materialize(
        find_spanning_edges(
            _assign_groups(block_members, "block"), make_predicate, ~is_hub
        ),
        "links",
    )

    relabelled = (
        partitioned.filter("blocks > 1")
        .join(local_edges, "node", "left")
        .withColumn("node", coalesce("root", "node"))
    )
    relabelled = materialize(relabelled, "placed")
    unmatched = relabelled.filter(~is_hub)
    if unmatched.isEmpty():
        return local_edges
    probe_block_counts = materialize(
        unmatched.groupBy("neighbourhood").agg(num_blocks.alias("parties")), "parties"
    )
    probes = (
        lookup_join(unmatched, probe_block_counts, ["neighbourhood"])
        .withColumn("party", col("home") % col("parties"))
        .withColumn("block", explode(array_remove(_index_range("blocks"), col("home"))))
    )
    targets = lookup_join(relabelled, probe_block_counts, ["neighbourhood"]).withColumn(
        "party", explode(_index_range("parties"))
    )
    cross_block_groups = _assign_groups(probes, "party", "block").union(
        _assign_groups(targets, "party", "home")
    )
    return local_edges.union(find_spanning_edges(cross_block_groups, make_predicate))


def _index_range(size_col: str) -> Column:
    return sequence(lit(0), col(size_col) - 1)


def _assign_groups(members: DataFrame, *key_cols: str) -> DataFrame:
    return members.select(
        xxhash64("neighbourhood", *key_cols).alias("group"), "node", "shingles"
    )


def _make_jaccard_predicate(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> PairPredicate:
    """Build the exact Jaccard check, skipping pairs ruled out by an overlap bound or the estimate."""
    offsets = batch["shingles"].offsets.to_numpy()
    values = batch["shingles"].values.to_numpy()
    shingle_sets = [values[start:end] for start, end in pairwise(offsets)]
    sizes = np.diff(offsets).astype(np.int64)
    shared_counts = _count_shared_shingles(
        shingle_sets, sizes, batch["group"].to_numpy()
    )
    sketches = similarity.sketch_matrix(batch["shingles"])

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        max_overlap = np.minimum(shared_counts[left], shared_counts[right])
        pairs = np.flatnonzero(
            similarity.is_reached(max_overlap, total_size - max_overlap)
        )
        overlap = np.zeros_like(max_overlap)
        for pair in pairs[
            similarity.may_link(sketches[left[pairs]], sketches[right[pairs]])
        ]:
            overlap[pair] = len(
                np.intersect1d(
                    shingle_sets[left[pair]], shingle_sets[right[pair]], True
                )
            )
        return similarity.is_reached(overlap, total_size - overlap)

    return is_similar


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Count the shingles in each set that also occur in another set of the same group."""
    counts = np.empty_like(sizes)
    for start, end in pairwise(
        [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(shingle_sets)]
    ):
        _, first_indices, frequencies = np.unique(
            np.concatenate(shingle_sets[start:end]),
            return_index=True,
            return_counts=True,
        )
        set_indices = np.searchsorted(
            np.cumsum(sizes[start:end]), first_indices[frequencies == 1], "right"
        )
        counts[start:end] = sizes[start:end] - np.bincount(
            set_indices, minlength=end - start
        )
    return counts
