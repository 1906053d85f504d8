"""Data quality checks for values in the staging table."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_replace,
    struct,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from starmart.functions.casts import too_long
from starmart.functions.dates import parse_date
from starmart.functions.measures import MONEY
from starmart.operators.joins import lookup_join
from starmart.operators.running import order_statistics
from starmart.retail import MEASURES
from starmart.sources.scratch import materialize
from starmart.specs import Field, Layout

_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def find_amount_mismatches(staging: DataFrame) -> DataFrame:
    """Return rows whose total is not exactly quantity times unit price, with the difference."""
    expected = col("quantity") * col("price_per_unit")
    return staging.filter(col("total_amount") != expected).select(
        "transaction_id",
        "received_at",
        *MEASURES,
        expected.cast(MONEY).alias("expected_amount"),
        (col("total_amount") - expected).cast(MONEY).alias("difference"),
    )


def find_schema_violations(staging: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per staging value that violates `layout`, with `column_name` and `problem`.

    `problem` is 'missing', 'too_long' (strings), 'invalid' (dates) or 'too_large' (numbers).
    """
    checks = [
        _classify_violation(field).alias(f"_{field.column}") for field in layout.fields
    ]
    aliases = [f"_{column}" for column in layout.columns]
    invalid = staging.select("transaction_id", "received_at", *checks).dropna(
        "all", subset=aliases
    )
    cols = [col(alias).alias(column) for alias, column in zip(aliases, layout.columns)]
    unpivoted = invalid.unpivot(
        ["transaction_id", "received_at"], cols, "column_name", "problem"
    )
    return unpivoted.dropna(subset="problem")


def audit_date_strings(staging: DataFrame) -> DataFrame:
    """Flag date strings as 'missing', 'invalid' or 'collision' (one date in multiple formats)."""
    date_strings = (
        staging.groupBy("transaction_date")
        .agg(count("*").alias("row_count"))
        .withColumn("full_date", parse_date(col("transaction_date")))
    )
    # A date has at most four formats. Each unparseable string gets its own window partition.
    format_count = expr(
        "count(*) OVER (PARTITION BY full_date, if(full_date IS NULL, transaction_date, NULL))"
    )
    problem = (
        when(isnull("transaction_date"), "missing")
        .when(isnull("full_date"), "invalid")
        .when(format_count > 1, "collision")
    )
    df = date_strings.select(
        "transaction_date", problem.alias("problem"), "full_date", "row_count"
    )
    return df.dropna(subset="problem")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency, width and range.

    Each column is aggregated separately in its native type. With Parquet, column pruning means
    each byte is still read only once.
    """
    value_counts = reduce(
        DataFrame.union, (_value_counts(df, field) for field in df.schema)
    )
    non_null_count = when(col("filled"), col("count")).otherwise(0)
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - non_null_count).alias("null_count"),
        count_if("filled").alias("distinct_count"),
        F.max(non_null_count).alias("top_count"),
        F.max("bytes").alias("max_bytes"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def normalise_name(column: str) -> Column:
    """Normalise a name column by trimming, collapsing repeated spaces and lowercasing."""
    return lower(regexp_replace(trim(column), " +", " "))


def build_canonical_category_map(staging: DataFrame) -> DataFrame:
    """Map each category spelling to its most frequent variant, ignoring case and extra spaces."""
    spellings = (
        staging.dropna(subset="product_category")
        .groupBy("product_category")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", normalise_name("product_category"))
    )
    frequency_order = struct(-col("row_count"), "product_category")
    canonical_names = spellings.groupBy("folded").agg(
        min_by("product_category", frequency_order).alias("canonical_category"),
        count("*").alias("spellings"),
    )
    return spellings.join(canonical_names, "folded").drop("folded")


def find_price_outliers(staging: DataFrame, k: int = 3) -> DataFrame:
    """Return rows priced outside their category's Tukey fences, [Q1 - k * IQR, Q3 + k * IQR]."""
    prices = staging.select(
        "transaction_id", "received_at", "product_category", "price_per_unit"
    )
    prices = prices.dropna(subset=["product_category", "price_per_unit"])
    quartiles = order_statistics(
        prices, "price_per_unit", _QUARTILES, ["product_category"]
    )
    price = col("price_per_unit")
    q1 = col("q1")
    q3 = col("q3")
    bounds = quartiles.withColumns(
        {"low": q1 - (q3 - q1) * k, "high": q3 + (q3 - q1) * k}
    )
    side = when(price < col("low"), "low").when(price > col("high"), "high")
    with_bounds = lookup_join(
        prices, materialize(bounds, "fences"), ["product_category"]
    )
    return with_bounds.select(*prices.columns, q1, q3, side.alias("side")).dropna(
        subset="side"
    )


def _classify_violation(field: Field) -> Column:
    value = col(field.column)
    problem = when(
        value.isNull(), lit("missing" if field.required else None).cast("string")
    )
    if field.data_type == "date":
        return problem.when(parse_date(value).isNull(), "invalid")
    if field.data_type != "string":
        return problem.when(value.try_cast(field.data_type).isNull(), "too_large")
    if field.max_bytes is not None:
        return problem.when(too_long(value, field.max_bytes), "too_long")
    return problem


def _value_counts(df: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    counts = df.groupBy(col(field.name).alias("value")).count()
    # Add a (null, 0) placeholder so the column is profiled even when the table is empty.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(lit(None), "id")
    byte_length = (
        octet_length(value) if isinstance(field.dataType, StringType) else lit(None)
    )
    numeric_value = value if isinstance(field.dataType, NumericType) else lit(None)
    return counts.union(placeholder).select(
        lit(field.name).alias("column_name"),
        value.isNotNull().alias("filled"),
        "count",
        byte_length.cast("int").alias("bytes"),
        numeric_value.cast(MONEY).alias("number"),
    )
