"""File access through the Hadoop FileSystem API, so paths resolve as they do in `spark.read`."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "1000000d"


def stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that ingests all files, including backfills with old timestamps."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def from_uri(uri: str) -> str:
    """Convert a URI from Spark's `inputFiles` or `_metadata` to a qualified path."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises FileExistsError if it already exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(f".{uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(jvm_path) or not file_system.rename(temp_path, jvm_path):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)
