"""A folder of named Parquet tables with atomic multi-table commits.

Plain Parquet has no multi-table transactions, so data files are treated as immutable. Each write
goes to a new folder, and a small versioned manifest then lists the paths that make up each table.
A job that fails or is stopped commits no manifest: readers keep seeing the previous version, and
a restart cannot duplicate rows. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart.errors import ConcurrentChange, TableExists, TableNotFound
from starmart.sources import files, scratch

SOURCE_FILE = "source_file"

_FOLDER_NAME = re.compile("[0-9a-f]{32}")


class Snapshot:
    """A point-in-time view of a warehouse's tables and metadata (`notes`)."""

    def __init__(self, spark: SparkSession, manifest: dict[str, Any]):
        self.spark = spark
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.notes: dict[str, Any] = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> DataFrame:
        return self.scan(name, self.paths(name))

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        return self.table(name) if name in self else None

    def create_views(self) -> None:
        """Register each table as a session-scoped temporary view of the same name."""
        for name in self._tables:
            self.table(name).createOrReplaceTempView(name)

    def paths(self, name: str) -> list[str]:
        """Return the table's data folders and files."""
        return list(self._entry(name)["paths"])

    def scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files using the table's schema."""
        schema = self._entry(name)["schema"]
        if not paths:
            fields = StructType.fromDDL(schema).fields
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return self.spark.range(0).select(null_cols)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise TableNotFound(f"the warehouse has no table {name}")
        return self._tables[name]


class WriteTransaction(Snapshot):
    """Changes that are written but not yet committed. Reads see the transaction's own writes.

    `notes` holds small metadata values committed with the tables, such as the last applied batch ID.
    """

    def __init__(self, spark: SparkSession, manifest: dict[str, Any], root: str):
        super().__init__(spark, manifest)
        self._root = root

    def new_folder(self, label: str) -> str:
        """Return a new unique path inside the warehouse."""
        return f"{self._root}/{label}/{uuid4().hex}"

    def attach(self, name: str, schema: str, paths: Sequence[str]) -> None:
        """Add existing Parquet files to a table without copying them, creating the table if needed.

        The files may contain extra columns, which the table ignores.
        """
        entry = self._tables.setdefault(name, {"schema": schema, "paths": []})
        if entry["schema"] != schema and self.table(name).schema != StructType.fromDDL(
            schema
        ):
            raise TableExists(f"the warehouse has a table {name} with other columns")
        entry["paths"].extend(files.qualify_path(self.spark, path) for path in paths)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema."""
        if name in self:
            raise TableExists(f"the warehouse already has a table {name}")
        self.attach(name, schema, [])

    def drop(self, *names: str) -> None:
        """Remove the tables from the manifest, if they exist."""
        for name in names:
            self._tables.pop(name, None)

    def replace(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Create or replace the table and return the written rows."""
        self.drop(name)
        return self.append(name, df, split_by)

    def append(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return the written rows.

        Missing columns are set to null. With `split_by`, the files are partitioned by that column.
        """
        if name in self:
            df = conform_to_schema(df, StructType.fromDDL(self._entry(name)["schema"]))
        else:
            self.create(
                name, ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
            )
        return self.append_annotated(name, df, split_by)

    def append_annotated(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Append rows with a superset of the table's columns and read them back with all columns."""
        folder = self.new_folder(name)
        if split_by:
            df.withColumn("part", col(split_by)).write.partitionBy("part").parquet(
                folder
            )
        else:
            df.write.parquet(folder)
        self._entry(name)["paths"].append(folder)
        return self.spark.read.schema(df.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def detach(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Remove folders or files from a table's manifest entry and return their rows.

        Only partially detached folders are expanded into individual file paths.
        """
        detached_paths = set(paths)
        entry = self._entry(name)
        parents = {
            path[: match.start()]
            for path in detached_paths
            for match in re.finditer("/", path)
        }
        affected_df = self.scan(
            name, [path for path in entry["paths"] if path in parents]
        )
        remaining_files = {
            files.from_uri(uri) for uri in affected_df.inputFiles()
        } - detached_paths
        unaffected_paths = [
            path
            for path in entry["paths"]
            if path not in detached_paths and path not in parents
        ]
        entry["paths"] = [*unaffected_paths, *sorted(remaining_files)]
        return self.scan(name, paths)

    def with_source_file(self, name: str) -> DataFrame:
        """Return the table with each row's file path in SOURCE_FILE, as required by `take_out`."""
        source_file = col("_metadata.file_path") if self.paths(name) else lit("")
        return self.table(name).withColumn(SOURCE_FILE, source_file)

    def take_out(self, name: str, affected_df: DataFrame) -> DataFrame:
        """Detach the files containing affected rows and return all their rows for rewriting.

        `affected_df` must derive from `with_source_file`. Only file paths are collected to the
        driver, where Spark already holds the table's file listing.
        """
        uris = affected_df.select(SOURCE_FILE).distinct().collect()
        return self.detach(name, sorted(files.from_uri(uri) for (uri,) in uris))


class Warehouse:
    """The tables under `root`, which defaults to a new path in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or scratch.new_folder(spark, "warehouse")
        )
        names = files.list_names(spark, f"{self.root}/_manifests")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._version = max(versions, default=0)

    @property
    def version(self) -> int:
        """The number of commits so far, by this or any other job."""
        while files.exists(self.spark, self._manifest_path(self._version + 1)):
            self._version += 1
        return self._version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the committed tables, isolated from later commits."""
        return Snapshot(self.spark, self._read_manifest(self.version))

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def tables(self) -> list[str]:
        return self.snapshot().tables()

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Open a write transaction and commit it atomically if the block exits without error.

        Temporary tables created inside the block are removed on exit.
        """
        version = self.version
        manifest = self._read_manifest(version)
        with scratch.temporary_tables(self.spark):
            yield WriteTransaction(self.spark, manifest, self.root)
        try:
            manifest_json = json.dumps(manifest, indent=1)
            files.create_text(
                self.spark, self._manifest_path(version + 1), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentChange(f"{self.root} was changed by another job") from error

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced tables and failed runs. The library never deletes them.

        They are safe to delete once no job is writing and no reader holds an older snapshot.
        """
        snapshot = self.snapshot()
        paths = [path for name in snapshot.tables() for path in snapshot.paths(name)]
        paths += [value for value in snapshot.notes.values() if isinstance(value, str)]
        referenced_folders = {
            tuple(path.removeprefix(f"{self.root}/").split("/")[:2]) for path in paths
        }
        return [
            f"{self.root}/{label}/{name}"
            for label in files.list_names(self.spark, self.root)
            for name in files.list_names(self.spark, f"{self.root}/{label}")
            if _FOLDER_NAME.fullmatch(name) and (label, name) not in referenced_folders
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:09d}.json"

    def _read_manifest(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a DataFrame to a table schema by column name, like an INSERT with a column list.

    Unknown columns and values that overflow their column type cause an error.
    """
    unknown_cols = sorted(set(df.columns) - set(schema.names))
    if unknown_cols:
        raise ValueError(f"the table has no columns {unknown_cols}")
    return df.to(schema)
