"""Manage tables in a Spark catalog database for access by SQL users and BI tools."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources import files
from starmart.sources.warehouse import conform_to_schema


class CatalogDatabase:
    """A catalog database whose table data is stored under `location`.

    Tables are external and each gets a unique directory, so dropping a table never deletes files
    and a recreated table never picks up old data.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._name = _quoted(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION :location",
            args={"location": self.location},
        )

    def drop(self, table: str) -> None:
        """Drop the table if it exists. Any other error propagates."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._full_name(table)}")

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty Parquet table with the given schema."""
        path = f"{self.location}/{table}/{uuid4().hex}"
        self.spark.catalog.createTable(self._full_name(table), path, "parquet", schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the table, matching columns by name."""
        conform_to_schema(df, self.table(table).schema).write.insertInto(
            self._full_name(table)
        )

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._full_name(table))

    def tables(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self._name}").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def _full_name(self, table: str) -> str:
        return f"{self._name}.{_quoted(table)}"


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
