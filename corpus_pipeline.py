"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are filtered first. Boilerplate lines are removed next, so that they cause neither
false negatives nor false positives in near-duplicate detection. The pipeline then keeps one
document per near-duplicate cluster, drops documents that overlap with the benchmark, and packs the
rest. Each stage is materialized as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from tallylake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallylake.llm.queries import train_toxicity_model, pack_training_documents
from tallylake.llm.settings import use_small_batches
from tallylake.llm.toxicity import drop_toxic
from tallylake.session import materialize
from tallylake.sources.folders import ParquetExport, repartition_small_scan

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NEAR_DUPLICATES = SimilarityConfig(shingle_words=5, threshold=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are kept, long texts are scored without truncation, and duplicate rows get
    the same prediction. Nulls in other columns have no effect. Empty input gives empty output.
    """
    docs = _documents(docs)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, update ``n_chars`` and drop documents that were only boilerplate.

    Near duplicates count as one document, so the lines specific to them are preserved and the next
    stage keeps one version intact. Null and blank texts pass through unchanged, and long texts are
    not truncated. Duplicate rows are counted once but all kept, while texts with a null id are
    counted individually. Empty input gives empty output.
    """
    cleaned_df = drop_recurring_lines(
        _documents(docs), TemplateTreeConfig(merged_at=NEAR_DUPLICATES)
    )
    is_changed = col("n_dropped") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id.

    Rows with a null id or no words are all kept, and long texts are compared without truncation.
    Empty input gives empty output.
    """
    return drop_near_duplicates(_documents(docs), NEAR_DUPLICATES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table in ``sf_dir``.

    Each row is checked independently on its full text, even if its id is null or duplicated. Null
    and empty texts are kept. Empty input gives empty output.
    """
    return drop_contaminated(
        _documents(docs), ParquetExport(spark, sf_dir)["benchmark"], 10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    A null or empty text becomes a single end-of-document token, and a long text spans multiple
    sequences. Duplicate rows are each packed, and a null source is treated like any other source.
    Empty input gives empty output.
    """
    return pack_training_documents(_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    df = ParquetExport(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


def _documents(docs: DataFrame) -> DataFrame:
    """Enable small batches, select only the document columns and repartition small scans."""
    use_small_batches(docs.sparkSession)
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))
