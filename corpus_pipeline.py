"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, regardless of
their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmart.llm.decontamination import Decontaminator
from starmart.llm.jobs import build_packing_plan, train_toxicity_model
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.tables import read_corpus_table
from starmart.sources.scratch import temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labels in `sf_dir`. Keep null or empty texts."""
    return train_toxicity_model(spark, sf_dir).clean(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in at least five documents and recompute n_chars.

    Each such line is kept in one document. No rows are dropped, even if their text is null or
    becomes empty.
    """
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard similarity >= 0.8), keeping the lowest doc_id.

    Rows with no words or no ID are kept. Identical rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% word overlap with the benchmark in `sf_dir`. Keep empty texts."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text is one token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as save_final:
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            with temporary_tables(spark) as save_intermediate:
                save = save_final if stage_number == len(STAGES) else save_intermediate
                docs = save(stage(spark, docs, sf_dir), name)
    return docs
