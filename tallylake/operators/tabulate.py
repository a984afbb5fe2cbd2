"""Convert response records into a table with one string column per normalized field name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    when,
)

from tallylake.functions.names import normalize_name, quoted
from tallylake.operators.envelopes import record_texts
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.unwrapping import STANDARD, UnwrapRule

# More distinct keys than this means that a source uses data as keys, which is too wide for a table.
MAX_FIELDS = 50_000
# Responses with more records than this are converted and written by multiple tasks.
RECORDS_PER_TASK = 20_000

# Prefix for fields that collide with an audit column. Normalized names never contain a hyphen.
_COLLISION_PREFIX = "source-"


@dataclass
class BatchSummary:
    """Counts and field names for a group of validated responses."""

    answers: int = 0
    failures: int = 0
    records: int = 0
    largest_reply: int = 0
    fields: list[str] = field(default_factory=list)

    @property
    def is_too_wide(self) -> bool:
        """Whether the field count exceeds ``MAX_FIELDS``. If so, the summary is incomplete."""
        return len(self.fields) > MAX_FIELDS


def summarize_batches(
    validated_df: DataFrame, group_column: str
) -> dict[str, BatchSummary]:
    """Summarize each group's ``error``, ``records`` and ``fields`` without reading bodies."""
    fields_df = validated_df.select(
        group_column, "error", "records", posexplode_outer("fields").alias("n", "key")
    )
    is_first_field = coalesce("n", lit(0)) == 0
    counts_df = fields_df.groupBy(group_column, "key").agg(
        count_if(is_first_field & col("error").isNull()).alias("answers"),
        count_if(is_first_field & col("error").isNotNull()).alias("failures"),
        F.sum(when(is_first_field, col("records")).otherwise(0)).alias("records"),
        F.max("records").alias("largest_reply"),
    )
    # Keep each group's null-key row and just enough other rows to detect that it is too wide.
    row_number = F.row_number().over(Window.partitionBy(group_column).orderBy("key"))
    bounded_df = counts_df.withColumn("place", row_number).filter(
        col("place") <= MAX_FIELDS + 2
    )
    summaries = defaultdict(BatchSummary)
    for row in bounded_df.collect():
        summary = summaries[row[group_column]]
        summary.answers += row.answers
        summary.failures += row.failures
        summary.records += row.records
        summary.largest_reply = max(summary.largest_reply, row.largest_reply)
        if row.key is not None:
            summary.fields.append(row.key)
    return dict(sorted(summaries.items()))


def build_text_table(
    responses_df: DataFrame,
    fields: Iterable[str],
    stamps: Mapping[str, Column | str],
    rule: UnwrapRule = STANDARD,
    *,
    spread: bool = False,
    scan: ScanConfig | None = ScanConfig(),
) -> DataFrame:
    """Return one row per record, with a string column per normalized name in ``fields``.

    Columns are sorted by name and followed by the audit columns in ``stamps``. Each audit column is
    either an expression over the response columns and ``record_pos``, or an exact record key. Keys
    with the same normalized name are coalesced in code point order. A name that is empty or
    collides with an audit column gets a prefix, which :func:`field_name` removes.
    """
    aliases = {f"_field_{n}": key for n, key in enumerate(sorted(fields))}
    aliases_by_name = defaultdict(list)
    for alias, key in aliases.items():
        aliases_by_name[_resolve_name_collision(normalize_name(key), stamps)].append(
            alias
        )
    audit_keys = {value for value in stamps.values() if isinstance(value, str)}
    columns_by_key = {
        key: col(alias) for alias, key in aliases.items() if key in audit_keys
    }
    null_string = lit(None).cast("string")
    stamps = {
        name: columns_by_key.get(v, null_string) if isinstance(v, str) else v
        for name, v in stamps.items()
    }
    return record_texts(responses_df, aliases, rule, spread=spread, scan=scan).select(
        *[
            coalesce(*aliases_by_name[name]).alias(name)
            for name in sorted(aliases_by_name)
        ],
        *[value.alias(name) for name, value in stamps.items()],
    )


def add_missing_text_columns(
    df: DataFrame, expected_columns: Iterable[str]
) -> DataFrame:
    """Add each missing expected column as a null string column."""
    null_string = lit(None).cast("string")
    return df.withColumns(
        {name: null_string for name in expected_columns if name not in df.columns}
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def cells(df: DataFrame, ids: Collection[str], columns: Iterable[str]) -> DataFrame:
    """Unpivot string ``columns`` into ``column_name`` and ``cell`` rows, dropping nulls."""
    map_entries = [
        item for name in columns for item in (lit(field_name(name)), col(quoted(name)))
    ]
    values_by_name = create_map(*map_entries).cast("map<string,string>")
    return df.select(*ids, explode(values_by_name).alias("column_name", "cell")).dropna(
        subset="cell"
    )


def field_name(column: str) -> str:
    """Return the normalized field name for a column produced by :func:`build_text_table`."""
    return column.removeprefix(_COLLISION_PREFIX)


def _resolve_name_collision(name: str, reserved_names: Collection[str]) -> str:
    return _COLLISION_PREFIX + name if name in reserved_names or not name else name
