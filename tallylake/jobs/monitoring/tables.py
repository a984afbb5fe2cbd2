"""Size and completeness metrics for lakehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from tallylake.functions.dates import utc_month_key
from tallylake.functions.names import quoted
from tallylake.operators.tabulate import union_batches
from tallylake.storage.lakehouse import Lakehouse

_COMPLETENESS_TYPE = (
    "array<struct<column_name: string, filled_count: bigint, added_in: string>>"
)


def compute_table_sizes(
    lake: Lakehouse, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return row and column counts for each table, given as a (layer, entity) pair."""

    def compute_size(layer: str, entity: str) -> DataFrame:
        table = lake.table(layer, entity)
        df = table.read()
        return df.agg(
            lit(layer.lower()).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_batches(compute_size(*table) for table in tables)


def count_bronze_rows(tables: Iterable[DataFrame]) -> DataFrame:
    """Count Bronze rows and loads per endpoint, including a total row even if there is no data."""
    bronze_df = union_batches(df.select("_endpoint", "_extracted_at") for df in tables)
    loads_df = bronze_df.groupBy(
        col("_endpoint").alias("endpoint"), "_extracted_at"
    ).count()
    measures = [
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count_distinct("_extracted_at").alias("loads"),
        F.max("_extracted_at").alias("last_load"),
    ]
    per_endpoint_df = (
        loads_df.groupBy("endpoint")
        .agg(*measures)
        .select(lit(False).alias("is_total"), "*")
    )
    total_df = loads_df.agg(
        lit(True).alias("is_total"), lit("").alias("endpoint"), *measures
    )
    return per_endpoint_df.unionByName(total_df)


def compute_column_completeness(
    bronze_df: DataFrame, batch_col: Column, added_in: Mapping[str, str]
) -> DataFrame:
    """Count non-null values per batch for each column in ``added_in``."""
    column_stats = [
        struct(lit(name), count(quoted(name)), lit(first_batch))
        for name, first_batch in added_in.items()
    ]
    batches_df = bronze_df.groupBy(batch_col).agg(
        count("*").alias("row_count"),
        array(*column_stats).cast(_COMPLETENESS_TYPE).alias("columns"),
    )
    return batches_df.select("*", inline("columns")).select(
        batches_df.columns[0], "column_name", "row_count", "filled_count", "added_in"
    )


def build_compaction_report(
    before_df: DataFrame, after_df: DataFrame, key_col: str
) -> DataFrame:
    """Count rows before and after compaction, and distinct keys, per endpoint and load month."""
    group_cols = [col("_endpoint"), utc_month_key("_extracted_at").alias("load_month")]
    after_counts_df = after_df.groupBy(group_cols).agg(
        count("*").alias("rows_after"), count_distinct(key_col).alias("distinct_keys")
    )
    before_counts_df = before_df.groupBy(group_cols).agg(
        count("*").alias("rows_before")
    )
    return before_counts_df.join(after_counts_df, ["_endpoint", "load_month"]).select(
        *before_counts_df.columns,
        "rows_after",
        (col("rows_before") - col("rows_after")).alias("rows_removed"),
        "distinct_keys",
    )
