"""Read and write SQL database tables over parallel JDBC connections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, octet_length, percentile_approx

from starmart.errors import ConstraintViolation, StarmartError
from starmart.functions.casts import empty_to_null
from starmart.sources import files, scratch

# Longer strings use the database's large object type.
_MAX_VARCHAR_LENGTH = 4000
_MAX_WRITE_ATTEMPTS = 3
_SETTINGS_PREFIX = "spark.starmart.jdbc."

# Derby loads twice as fast when a table lock serializes writers. Its log file is not needed.
_EMBEDDED_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.stream.error.method": "java.io.Writer.nullWriter",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as user and password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by `spark.starmart.jdbc.url`, if any.

        `spark.starmart.jdbc.connections` limits the connections; all other settings with that
        prefix are passed on as connection properties.
        """
        settings = {
            name.removeprefix(_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        connections = int(settings.pop("connections", cls.connections))
        return cls(settings.pop("url"), settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a Derby database for testing. It runs in-process, so it requires local mode."""
        if not scratch.is_local(spark):
            raise StarmartError(
                f"set {_SETTINGS_PREFIX}url to a database that executors reach"
            )
        database_dir = files.qualify_path(spark, scratch.new_folder(spark, "database"))
        scheme, _, path = database_dir.partition(":")
        location = path if scheme == "file" else f"memory:{path}"
        database = cls(f"jdbc:derby:{location};create=true", connections=4)
        system = spark._jvm.System
        unset_properties = [
            name for name in _EMBEDDED_SETTINGS if system.getProperty(name) is None
        ]
        for name in unset_properties:
            system.setProperty(name, _EMBEDDED_SETTINGS[name])
        try:
            # Derby reads the system properties at startup, which the first connection triggers.
            spark.read.jdbc(database.url, "SYSIBM.SYSDUMMY1")
        finally:
            for name in unset_properties:
                system.clearProperty(name)
        return database

    def write(
        self, df: DataFrame, table: str, widths: Mapping[str, int] | None = None
    ) -> None:
        """Create or overwrite the table with the schema and rows of `df`.

        Each string column is sized to the larger of its `widths` entry and its longest value.
        Empty strings are stored as null, because some databases do not distinguish the two.

        Each task inserts in a single transaction. If an executor is lost after committing but
        before reporting success, the retried task inserts duplicates. A row count check detects
        this and retries the whole write.
        """
        spark = df.sparkSession
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        length_exprs = (
            greatest(F.max(octet_length(name)), lit(1)) for name in string_cols
        )
        expected_count, *max_lengths = df.agg(count("*"), *length_exprs).first()
        column_types = [
            f"`{name}` VARCHAR({max(length, (widths or {}).get(name, 0))})"
            for name, length in zip(string_cols, max_lengths)
            if length <= _MAX_VARCHAR_LENGTH
        ]
        options = dict(
            self.properties, numPartitions=self.connections, batchsize=self.batch_size
        )
        if column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)

        # Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject.
        is_derby = self.url.startswith("jdbc:derby:")
        normalized_df = df.withColumns(
            {name: empty_to_null(df[name]) for name in string_cols}
        )
        writer = (df.fillna("") if is_derby else normalized_df).write.options(**options)
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, mode="overwrite")
            if self.row_count(spark, table) == expected_count:
                break
        else:
            raise ConstraintViolation(
                f"{table} does not hold the {expected_count} rows written to it"
            )
        for column in (self.quoted(spark, name) for name in string_cols if is_derby):
            self.execute(spark, f"ALTER TABLE {table} ALTER COLUMN {column} NULL")
            self.execute(
                spark, f"UPDATE {table} SET {column} = NULL WHERE LENGTH({column}) = 0"
            )

    def split_points(self, df: DataFrame, column: str) -> list:
        """Return partition bounds on a numeric column that roughly balance rows per connection."""
        probabilities = [index / self.connections for index in range(self.connections)]
        return sorted(
            set((df.agg(percentile_approx(column, probabilities)).first()[0] or [])[1:])
        )

    def read(
        self, spark: SparkSession, table: str, column: str, bounds: Sequence
    ) -> DataFrame:
        """Read a full table, partitioned on `column` at `bounds`, with one connection per range."""
        name = self.quoted(spark, column)
        predicates = [
            f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"{name} < {bounds[0]} OR {name} IS NULL",
                f"{name} >= {bounds[-1]}",
            ]
        properties = {**self.properties, "fetchsize": str(self.batch_size)}
        return spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=properties
        )

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self._compute(spark, "COUNT(*)", table))

    def total(self, spark: SparkSession, table: str, column: str) -> Decimal:
        """Return the sum of a monetary column, computed in the database."""
        amount = f"CAST({self.quoted(spark, column)} AS DECIMAL(31, 2))"
        return self._compute(spark, f"SUM({amount})", table) or Decimal(0)

    def drop(self, spark: SparkSession, table: str) -> None:
        """Drop the table if it exists and is readable."""
        try:
            spark.read.jdbc(self.url, table, properties=dict(self.properties))
        except (AnalysisException, Py4JJavaError):
            return
        self.execute(spark, f"DROP TABLE {table}")

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.createStatement().executeUpdate(statement)

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _compute(self, spark: SparkSession, aggregate: str, table: str):
        query = f"(SELECT {aggregate} AS figure FROM {table}) computed"
        return spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()[0]
