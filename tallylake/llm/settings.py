"""Spark settings that limit the disk and memory usage of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallylake.session import changed_settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def releasing_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator so Spark cleans up shuffle files after each step it materializes.

    The files would otherwise stay on the executors until garbage collection runs on the driver.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with changed_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
            return operator(df, *args, **kwargs)

    return wrapper


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already set.

    Both the JVM and the Python workers, which are reused across tasks, buffer several batches.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2 << 20))
