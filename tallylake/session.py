"""Spark session defaults, shared temporary storage and helpers for Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Speculative execution of a fetch task would duplicate API calls.
    "spark.speculation": "false",
    # Recording a call site per column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    settings: Mapping[str, str] | None = None, *, metastore: bool = False
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    With ``metastore``, tables are registered in the Hive metastore and persist across sessions.
    """
    builder = SparkSession.builder.appName("tallylake").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's runtime config, restoring the original values on exit.

    A lock serializes callers so that one thread cannot restore another's temporary values.
    """
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key) for key in changes}
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                spark.conf.set(key, value)


def new_shared_temp_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    *,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to shared temporary storage and read them back.

    The result is computed once, has its lineage truncated and survives executor loss.
    """
    spark = rows.sparkSession
    temp_path = new_shared_temp_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(temp_path, compression=compression)
    return spark.read.schema(rows.schema).parquet(temp_path).select(*rows.columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata such as column names, raising if there are more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with_session_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(with_session_context(action)) for action in actions]
    return [future.result() for future in futures]
