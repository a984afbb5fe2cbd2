"""Migrate a legacy Bronze table whose values were stored as Python string representations.

Legacy loads wrote missing values as ``None`` or ``nan``, and lists as ``[{'Produto': 'P1'}]``,
which is not valid JSON. After the migration, the affected invoices get their line items in Silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, make_valid_utf8, trim, when

from tallylake.functions.json_source import parse_strict_json
from tallylake.functions.json_values import with_parsed_json
from tallylake.functions.names import quoted
from tallylake.functions.python_literals import literal_to_json
from tallylake.jobs.ingestion.bronze import get_business_columns
from tallylake.operators.tasks import computed_column
from tallylake.run import Run
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import logged

# Only exact matches represent nulls. Padded or differently cased variants are real data.
NULL_MARKERS = ("None", "nan")
STATE_SUFFIX = "_state"

_PARSED, _READ = "_parsed_nested", "_read_nested"


def migrate_legacy_table(
    lake: Lakehouse,
    run: Run,
    legacy_df: DataFrame,
    target: str,
    *,
    keys: Sequence[str] = (),
    nested: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite Bronze table ``target`` with :func:`migrate_legacy_rows` output and return it."""
    table = lake.table("bronze", target)
    with logged(lake, run, "migrate_legacy_table", "bronze", target) as task:
        task.rows_written = table.replace(
            migrate_legacy_rows(legacy_df, keys, nested), partition_by
        )
    return table.read()


def migrate_legacy_rows(
    legacy_df: DataFrame, keys: Sequence[str], nested: Sequence[str]
) -> DataFrame:
    """Replace ``NULL_MARKERS`` with nulls and convert the ``nested`` columns to JSON.

    All rows are kept, and ``keys`` and audit columns are unchanged. Each nested column is followed
    by a state column: ``missing`` (null or only spaces), ``json`` (already strict JSON),
    ``converted``, or ``unreadable`` (e.g. truncated). Only converted values are rewritten, so a
    rerun just changes ``converted`` to ``json``. There is no shuffle, and JSON stays in the JVM.
    """
    string_cols = {
        name
        for name in get_business_columns(legacy_df)
        if dict(legacy_df.dtypes)[name] == "string"
    }
    string_cols -= {*keys, *(name + STATE_SUFFIX for name in nested)}
    if invalid_cols := sorted(set(nested) - string_cols):
        raise ValueError(
            f"{', '.join(invalid_cols)} must be text columns other than the keys"
        )
    output_cols = []
    for name in legacy_df.drop(*(name + STATE_SUFFIX for name in nested)).columns:
        output_cols += [name, name + STATE_SUFFIX] if name in nested else [name]

    cols_by_name = {name: col(quoted(name)) for name in string_cols}
    df = legacy_df.withColumns(
        {n: when(~c.isin(*NULL_MARKERS), c) for n, c in cols_by_name.items()}
    )
    for name in nested:
        df = _convert_column_to_json(df, name)
    return df.select(*map(quoted, output_cols))


def _convert_column_to_json(df: DataFrame, col_name: str) -> DataFrame:
    def convert_value(text: str | None) -> tuple[str, str | None] | None:
        if text is None:
            return None
        # VARIANT also rejects some strict JSON, such as objects with duplicate keys.
        try:
            parse_strict_json(text)
        except ValueError:
            converted = literal_to_json(text)
            return "unreadable" if converted is None else "converted", converted
        return "json", None

    text = col(quoted(col_name))
    known_state = when(text.isNull() | (trim(text) == ""), "missing").when(
        col(_PARSED).isNotNull(), "json"
    )
    unparsed_text = when(known_state.isNull(), make_valid_utf8(text))
    updated_cols = {
        col_name + STATE_SUFFIX: coalesce(known_state, f"{_READ}.state"),
        col_name: coalesce(f"{_READ}.json", text),
    }
    return (
        with_parsed_json(df, text, _PARSED)
        .withColumn(
            _READ,
            computed_column(
                lambda: convert_value,
                "struct<state: string, json: string>",
                unparsed_text,
            ),
        )
        .withColumns(updated_cols)
        .drop(_PARSED, _READ)
    )
