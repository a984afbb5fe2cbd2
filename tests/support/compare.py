"""Run reference SQL against an export with DuckDB and compare results, ignoring row order."""

from __future__ import annotations

import json
import tomllib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RESULT_COLUMNS = tomllib.loads(
    (Path(__file__).parent / "result_columns.toml").read_text("utf-8")
)


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the export's Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _row_counts(table: pa.Table, json_column: str | None) -> Counter:
    return Counter(
        tuple(
            _normalize_value(value, name == json_column) for name, value in row.items()
        )
        for row in table.to_pylist()
    )


def _normalize_value(value: object, is_json_column: bool) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if is_json_column and value.startswith(("{", "[")):
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value
