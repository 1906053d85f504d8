"""Read and write directories of CSV files with headers so that values round-trip exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.specs import Layout

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, layout: Layout) -> None:
    """Write the layout's columns under their header names. `path` must not already exist.

    Nulls and empty strings are both written as empty fields.
    """
    renamed_df = df.select(
        *(col(field.column).alias(field.header) for field in layout.fields)
    )
    writer = renamed_df.write.options(
        **_options(layout), maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(path, emptyValue="")


def read_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read `write_csv` output, failing on any header or value that does not match the layout."""
    schema = ", ".join(f"`{field.header}` {field.data_type}" for field in layout.fields)
    # By default the parser treats a NUL character next to a quote as an escape and drops it.
    reader = spark.read.options(
        **_options(layout), charToEscapeQuoteEscaping=layout.quote
    )
    df = reader.csv(path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return df.toDF(*layout.columns)


def _options(layout: Layout) -> dict[str, str | bool]:
    """Return CSV options that override Spark's default trimming and backslash quote escaping."""
    return {
        "header": True,
        "sep": layout.separator,
        "quote": layout.quote,
        "escape": layout.quote,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
