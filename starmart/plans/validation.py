"""Reconcile a star schema against the staging table it was built from."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from starmart.functions.measures import MONEY
from starmart.functions.predicates import any_null
from starmart.plans.star_build import read_dimensions, write_dimensions, write_fact
from starmart.retail import WIDE_STAR
from starmart.sources.datasets import read_staging
from starmart.sources.warehouse import Snapshot, Warehouse
from starmart.specs import DateDimension, Star


def reconcile(
    staging_df: DataFrame,
    snapshot: Snapshot,
    star: Star = WIDE_STAR,
    measure: str = "total_amount",
) -> DataFrame:
    """Return (metric, value, ok) rows for row counts, cardinalities, measure totals and null keys.

    `ok` indicates whether a star metric matches its expected value, and is null for informational
    metrics. Dropped and duplicated rows can cancel out in the row counts, so a load is valid only
    if all checks pass. Metrics are named after the tables: dim_customer produces DIM_CUSTOMER and
    DIM_CUSTOMER_ROWS, and the latter is compared with staging's DISTINCT_CUSTOMERS.
    """
    row_count = count("*")
    fact_count_metric = star.fact_table.upper()
    metric_dfs = [
        staging_df.agg(
            row_count.alias("STAGING"), F.sum(measure).alias("STAGING_TOTAL")
        ),
        snapshot.table(star.fact_table).agg(
            row_count.alias(fact_count_metric),
            F.sum(measure).alias("FACT_TOTAL"),
            count_if(any_null(star.dimension_keys)).alias("NULL_FK_COUNT"),
        ),
    ]
    expected = {
        fact_count_metric: col("STAGING"),
        "FACT_TOTAL": col("STAGING_TOTAL"),
        "NULL_FK_COUNT": lit(0),
    }
    for dimension, dim_df in read_dimensions(snapshot, star.dimensions).items():
        name = dimension.table.upper()
        if isinstance(dimension, DateDimension):
            metric_dfs.append(dim_df.agg(row_count.alias(name)))
            continue
        distinct_metric = f"DISTINCT_{name.removeprefix('DIM_')}S"
        metric_dfs.append(
            staging_df.agg(
                count_distinct(*dimension.natural_key).alias(distinct_metric)
            )
        )
        metric_dfs.append(
            dim_df.agg(row_count.alias(name), row_count.alias(f"{name}_ROWS"))
        )
        expected[f"{name}_ROWS"] = col(distinct_metric)

    sparse_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    wide_df = sparse_df.agg(
        *(F.max(name).cast(MONEY).alias(name) for name in sparse_df.columns)
    )
    metric_structs = (_metric(name, expected.get(name)) for name in wide_df.columns)
    return wide_df.select(inline(array(*metric_structs)))


def validation_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the standard star schema and reconcile the written tables against staging.

    Failed checks are reported but do not fail the job.
    """
    staging_df = read_staging(spark, data_dir)
    with Warehouse(spark, target).change() as txn:
        write_dimensions(txn, staging_df, WIDE_STAR.dimensions)
        write_fact(txn, staging_df, WIDE_STAR, gapless=False)
    return reconcile(staging_df, txn)


def _metric(name: str, expected: Column | None) -> Column:
    ok = (
        lit(None).cast("boolean")
        if expected is None
        else col(name).eqNullSafe(expected)
    )
    return struct(lit(name).alias("metric"), col(name).alias("value"), ok.alias("ok"))
