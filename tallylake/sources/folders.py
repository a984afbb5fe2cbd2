"""Parquet folder sources and file system helpers."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Suffix of the backup that holds a folder's old data while it is being replaced.
_PREVIOUS_SUFFIX = "~previous"


class TableSource(Protocol):
    """A job's input tables by name, such as ``bronze_titles``. A dict satisfies this protocol."""

    def __getitem__(self, table: str) -> DataFrame: ...


def read_folder(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame | None:
    """Read a Parquet folder, or return ``None`` if it has not been written. Other errors propagate.

    If ``schema`` is omitted, the schemas of all files are merged.
    """
    if not _exists(spark, folder):
        folder += _PREVIOUS_SUFFIX
        if not _exists(spark, folder):
            return None
    reader = (
        spark.read.schema(schema)
        if schema
        else spark.read.option("mergeSchema", "true")
    )
    try:
        return reader.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def replace_folder(spark: SparkSession, folder: str, writer: DataFrameWriter) -> None:
    """Write Parquet to a staging path, then rename it to ``folder`` once the write completes.

    If any step fails, :func:`read_folder` still sees the complete old or new data. Nothing is
    deleted: old data moves to the sibling ``_replaced`` folder, which needs a retention policy.
    """
    parent, _, name = folder.rpartition("/")
    version = f"{name}-{uuid.uuid4().hex}"
    backup_path = folder + _PREVIOUS_SUFFIX
    staging_path = f"{parent}/_staged/{version}"
    archive_path = f"{parent}/_replaced/{version}"
    recover_folder(spark, folder)
    writer.parquet(staging_path)
    if _exists(spark, backup_path):
        _move(spark, backup_path, f"{archive_path}-earlier")
    try:
        if _exists(spark, folder):
            _move(spark, folder, backup_path)
        _move(spark, staging_path, folder)
    finally:
        recover_folder(spark, folder)
    if _exists(spark, backup_path):
        _move(spark, backup_path, archive_path)


def recover_folder(spark: SparkSession, folder: str) -> None:
    """Restore a folder from its backup if a replacement was interrupted."""
    if not _exists(spark, folder) and _exists(spark, folder + _PREVIOUS_SUFFIX):
        _move(spark, folder + _PREVIOUS_SUFFIX, folder)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer partitions than the default parallelism.

    The shuffle is worthwhile before work that costs far more than reading, such as parsing JSON.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents on the file system that the path resolves to."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the files in a folder whose names match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return len(file_system.globStatus(path) or ())


def create_text_file(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file by writing to a staging path and renaming it once complete."""
    staging_path = f"{file}.{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, staging_path)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    _move(spark, staging_path, file)


def read_text_file(spark: SparkSession, file: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def _exists(spark: SparkSession, folder: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.exists(path)


def _move(spark: SparkSession, folder: str, to: str) -> None:
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, to)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not rename {folder} to {to}")


def _resolve_hadoop_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    """Return a folder's Hadoop ``FileSystem`` and ``Path``, which PySpark does not expose."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class ParquetExport:
    """A folder with one ``<table>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table. Its file listing is cached, so every access sees the same files."""
        if table not in self._opened:
            self._opened[table] = self.spark.read.parquet(self._path(table))
        return self._opened[table]

    def get(self, table: str) -> DataFrame | None:
        """Return the table, or ``None`` if it is not in the export."""
        return read_folder(self.spark, self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"
