"""Helpers for building small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from starmart.llm.tables import SCHEMAS
from starmart.sources.datasets import table_path

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "Ünïcode İstanbul ß 漢字 🙂 non\u00a0breaking\u2028line \x00 \x1f",
    "x" * 100_000,
    "again and " * 300,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "row hits n_hit contaminated text_hash keep kept kept_text n_lines score node root group host "
    "path rule verdict around within measures fold toxic good features position ids length end "
    "piece_id ancestor branch"
).split()


def make_arrow_table(rows, schema):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE t ({schema})")
        arrow_schema = connection.sql("FROM t").to_arrow_table().schema
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=DOCS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    names = [
        name
        for name in [*_CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.select("*", *(lit(name).alias(name) for name in names))


def write_corpus(data_dir, **tables):
    """Write all corpus tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(str(data_dir), table_name)).to_pylist()


def generate_text(seed, num_words=60):
    """Generate deterministic synthetic sentences. Different seeds produce unrelated texts."""
    random = Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tav ve".split()

    def generate_word():
        if random.random() < 0.35:
            return random.choice("the of and a to in is it".split())
        return "".join(random.choices(syllables, k=random.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (index % 12 == 11) for index in range(num_words)
    )


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words with tokens unique to the seed and word position."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)
