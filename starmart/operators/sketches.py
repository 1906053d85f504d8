"""Probabilistic sketches of large columns: distinct counts, frequent values and set membership."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.functions.predicates import any_null, row_hash
from starmart.operators.joins import find_hot_keys
from starmart.sources.warehouse import WriteTransaction, Snapshot

# 2^14 HyperLogLog registers take 8 KB and give a standard error of 0.8%.
_LG_REGISTERS = 14

# Per-partition sketches are merged in this many tasks before the final merge.
_MERGE_TASKS = 64

# With 16 bits per value and 6 of them set, the false positive rate is about 0.4%.
_VALUES_PER_WORD = 4
_BITS_SET_PER_VALUE = 6
_WORDS_PER_BLOCK = 256


def distinct_sketch(columns: Sequence[str], count_nulls: bool = False) -> Column:
    """Aggregate the distinct combinations of `columns` into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    hashed = row_hash(columns)
    if not count_nulls:
        hashed = when(~any_null(columns), hashed)
    return hll_sketch_agg(hashed, _LG_REGISTERS)


def estimate_distinct(df: DataFrame, sketches: Mapping[str, Column]) -> DataFrame:
    """Return one (item, row_count, estimate) row per named `distinct_sketch`, in a single scan."""
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        count("*").alias("row_count"),
        *(sketch.alias(name) for name, sketch in sketches.items()),
    )
    merged = partial_sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketches),
    )
    unpivoted = merged.unpivot("row_count", list(sketches), "item", "estimate")
    return unpivoted.select("item", "row_count", "estimate")


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values in roughly `share` or more of non-null rows, with estimated_rows and total_rows.

    Every value with a frequency of at least `share` is returned, none below `share` / 2 is, and
    each estimated frequency is within `share` / 4. Only fixed-size frequent-items sketches are
    shuffled. A sketch tracking m values has an error of at most 3.5 / m of its rows, so the
    combined error is bounded by the same fraction of all rows.
    """
    max_items_tracked = ceil(16 / share)
    non_null = df.select(column).filter(isnotnull(column))
    partial_top_k = non_null.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        expr(
            f"approx_top_k(`{column}`, {max_items_tracked}, {max_items_tracked})"
        ).alias("frequent")
    )
    estimates = (
        partial_top_k.select(inline("frequent"))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", non_null.agg(count("*")).scalar())
    )
    return estimates.filter(col("estimated_rows") >= col("total_rows") * (share * 0.75))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of 2 KB blocks (block_no, words), so it scales to any size.

    All bits for a value fall in a single word, so building and probing each take one shuffle by
    block. Blocks are assigned by hash, which keeps both shuffles balanced.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column's non-null values, sized for the input row count."""
        block_count = df.count() // (_VALUES_PER_WORD * _WORDS_PER_BLOCK) + 1
        hashes = df.filter(isnotnull(column)).select(xxhash64(column).alias("hash"))
        hashed = col("hash")
        bits_by_word = map_from_entries(collect_list(struct("word_no", "bits")))
        word_indices = sequence(lit(0), lit(_WORDS_PER_BLOCK - 1))
        words = transform(
            word_indices, lambda index: coalesce(col("filled")[index], lit(0))
        )
        blocks = (
            _partition_by_block(hashes, _block_index(hashed, block_count))
            .groupBy("block_no", _word_index(hashed).alias("word_no"))
            .agg(bit_or(_bit_mask(hashed)).alias("bits"))
            .groupBy("block_no")
            .agg(bits_by_word.alias("filled"))
        )
        return cls(blocks.select("block_no", words.alias("words")), block_count)

    @classmethod
    def load(cls, snapshot: Snapshot, table: str) -> BloomFilter:
        return cls(snapshot.table(table), snapshot.notes[f"{table}.block_count"])

    def save(self, txn: WriteTransaction, table: str) -> None:
        txn.replace(table, self.blocks)
        txn.notes[f"{table}.block_count"] = self.block_count

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Probe the filter with each distinct non-null value in `column`.

        Return each value with its `count` and a `maybe` flag, which is false if the value is
        definitely absent.
        """
        hashed = xxhash64(column)
        partitioned = _partition_by_block(
            df.select(column).dropna(), _block_index(hashed, self.block_count)
        )
        counts = partitioned.groupBy("block_no", column).agg(
            F.sum("count").alias("count")
        )
        word = coalesce(get("words", _word_index(hashed)), lit(0))
        might_contain = _bit_mask(hashed).bitwiseAND(bitwise_not(word)) == 0
        probed = counts.join(self.blocks, "block_no", "left")
        return probed.select(column, "count", might_contain.alias("maybe"))


def _partition_by_block(values: DataFrame, block_no: Column) -> DataFrame:
    """Repartition one column's values by block with a `count`, pre-aggregating hot keys."""
    counted = values.withColumn("count", lit(1).cast("bigint"))
    if hot_keys := find_hot_keys(values, values.columns):
        is_hot = xxhash64(*values.columns).isin(list(hot_keys))
        counted = counted.filter(~is_hot).union(
            values.filter(is_hot).groupBy(values.columns).count()
        )
    return counted.withColumn("block_no", block_no).repartition("block_no")


def _block_index(hashed: Column, block_count: int) -> Column:
    return shiftrightunsigned(hashed, _WORDS_PER_BLOCK.bit_length()) % block_count


def _word_index(hashed: Column) -> Column:
    return hashed.bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")


def _bit_mask(hashed: Column) -> Column:
    """Return the mask of bits that a hashed value sets in its word."""
    positions = [
        shiftright(xxhash64(hashed), 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_SET_PER_VALUE)
    ]
    bits = [call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
