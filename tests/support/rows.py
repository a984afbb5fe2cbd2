"""Helpers for building small DataFrames and collecting results as Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error

from tallylake.session import create_local_dataframe
from tallylake.sources.api import REPLY_SCHEMA

REFERENCE_TIME = datetime(2025, 6, 30, 23, tzinfo=UTC)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def envelope(*records: object) -> str:
    return json.dumps(
        {"Success": True, "Data": list(records), "Messages": []}, ensure_ascii=False
    )


def replies(spark: SparkSession, calls: Iterable[Sequence]) -> DataFrame:
    """Build API responses from (environment, endpoint, key, status, body), numbered in order."""
    rows = [
        (reply_id, *call[:3], REFERENCE_TIME, 10, *call[3:])
        for reply_id, call in enumerate(calls, 1)
    ]
    return create_local_dataframe(spark, rows, REPLY_SCHEMA)


def collect_sorted_tuples(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str | Column) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def evaluate(spark: SparkSession, column_fn, inputs: Sequence[str | None]) -> list:
    """Apply a column function to each string and return the results in input order."""
    input_df = create_local_dataframe(spark, enumerate(inputs), "n int, text string")
    return [
        value
        for _, value in collect_sorted_tuples(input_df, "n", column_fn(col("text")))
    ]


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails the Spark task when evaluated."""
    error = raise_error(col(column).cast("string")).cast(df.schema[column].dataType)
    return df.repartition(2).withColumn(column, error)


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    root = Path(urlsplit(folder).path)
    files = root.rglob("*.parquet")
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
