"""Column checks and profiling for Bronze tables. Each covers all its columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from tallylake.functions.names import quoted
from tallylake.functions.sketches import distinct_sketch
from tallylake.functions.text import MISSING_MARKERS, amount, clean, day
from tallylake.operators.tabulate import union_batches
from tallylake.run import Run
from tallylake.session import materialize
from tallylake.sources.folders import TableSource
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import log_quality

REQUIRED_COLUMNS = {
    "bronze_customers": ("id", "nome", "cpf_cnpj"),
    "bronze_invoices": ("numero", "cliente", "data_fatura", "valor_total"),
    "bronze_titles": ("titulo", "pessoa", "data_vencimento", "valor"),
}

# String parser for each declared type.
_TYPE_PARSERS = {"string": clean, "date": day, "decimal": amount}


def check_required(
    lake: Lakehouse,
    run: Run,
    tables: TableSource,
    required_cols: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count nulls and missing-value markers in required columns, and log the results."""

    def count_missing(name: str) -> Column:
        value = col(quoted(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(trim(value).isin(*MISSING_MARKERS)).alias("marker_count"),
        )

    counts_df = union_batches(
        tables[table_name]
        .agg(array(*map(count_missing, columns)).alias("columns"))
        .select(lit(table_name).alias("table_name"), inline("columns"))
        for table_name, columns in required_cols.items()
    )
    missing_count = col("null_count") + col("marker_count")
    results_df = materialize(
        counts_df.withColumn("passed", missing_count == 0), "required"
    )
    log_cols = {
        "test": lit("required"),
        "subject": col("column_name"),
        "checked": col("row_count"),
        "violations": missing_count,
    }
    log_quality(lake, run, results_df.withColumns(log_cols))
    return results_df


def check_schema(
    lake: Lakehouse,
    run: Run,
    table_name: str,
    df: DataFrame,
    declared_types: Mapping[str, str],
) -> DataFrame:
    """Validate a table of string columns against ``declared_types``, and log the results.

    Each business column gets the status ``missing``, ``undeclared``, ``ok`` or ``bad_values``.
    The smallest invalid value is reported as ``example``.
    """
    if unknown_types := set(declared_types.values()) - set(_TYPE_PARSERS):
        raise ValueError(
            f"Unknown types {sorted(unknown_types)}; use {', '.join(_TYPE_PARSERS)}"
        )

    def get_invalid_value(name: str) -> Column:
        if name not in df.columns or declared_types.get(name, "string") == "string":
            return lit(None).cast("string")
        return when(
            _TYPE_PARSERS[declared_types[name]](quoted(name)).isNull(),
            clean(quoted(name)),
        )

    def validate_column(name: str) -> Column:
        invalid_value = col(quoted(name))
        if name not in df.columns:
            status = lit("missing")
        elif name not in declared_types:
            status = lit("undeclared")
        else:
            status = when(count(invalid_value) > 0, "bad_values").otherwise("ok")
        return struct(
            lit(name).alias("column_name"),
            lit(declared_types.get(name)).cast("string").alias("declared_type"),
            status.alias("status"),
            count(invalid_value).alias("bad_values"),
            F.min(invalid_value).alias("example"),
        )

    business_cols = _without_audit_columns(
        dict.fromkeys([*declared_types, *df.columns])
    )
    summary_df = df.select(
        [get_invalid_value(name).alias(name) for name in business_cols]
    ).agg(
        count("*").alias("checked"),
        array(*map(validate_column, business_cols)).alias("all"),
    )
    results_df = materialize(summary_df.select("checked", inline("all")), "schema")
    log_cols = {
        "table_name": lit(table_name),
        "test": lit("schema"),
        "subject": col("column_name"),
        "violations": col("bad_values"),
        "passed": col("status") == "ok",
    }
    log_quality(lake, run, results_df.withColumns(log_cols))
    return results_df.drop("checked")


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Profile business columns by group: missing count, max length, approximate distinct count."""
    business_cols = _without_audit_columns(df.columns)

    def profile_column(name: str) -> Column:
        value = col(quoted(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )

    cleaned_df = df.withColumns({name: clean(quoted(name)) for name in business_cols})
    profiles_df = cleaned_df.groupBy(group_col).agg(
        array(*map(profile_column, business_cols)).alias("columns")
    )
    return profiles_df.select(group_col, inline("columns"))


def _without_audit_columns(names: Iterable[str]) -> list[str]:
    return [name for name in names if not name.startswith("_")]
