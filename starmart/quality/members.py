"""Data quality checks for stored dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, zeroifnull

from starmart.operators.joins import lookup_join
from starmart.specs import Dimension


def find_redundant_members(
    fact: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return members that are unreferenced or duplicate a member with a lower key (`same_as`)."""
    key = col(dimension.key)
    min_keys = dim_df.groupBy(dimension.columns).agg(F.min(key).alias("first_key"))
    members = (
        lookup_join(dim_df, min_keys, dimension.columns, nulls_equal=True)
        .join(fact.groupBy(dimension.key).count(), dimension.key, "left")
        .select(
            lit(dimension.table).alias("table_name"),
            key.alias("member_key"),
            zeroifnull("count").alias("fact_count"),
            nullif("first_key", key).alias("same_as"),
        )
    )
    return members.filter("fact_count = 0 OR same_as IS NOT NULL")
