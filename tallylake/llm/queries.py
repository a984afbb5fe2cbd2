"""Queries that run the corpus operators with production settings on a folder of exported tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``toxic``), ``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``,
``html``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tallylake.llm import warc
from tallylake.llm.decontamination import find_contamination
from tallylake.llm.line_templates import drop_recurring_lines
from tallylake.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tallylake.llm.neighbours import find_nearest_neighbours
from tallylake.llm.packing import pack_documents
from tallylake.llm.repeated_passages import WordGraph, remove_repeated_passages
from tallylake.llm.repeated_spans import remove_repeated_spans
from tallylake.llm.token_counts import UnigramVocabulary, count_tokens
from tallylake.llm.tokenizing import tokenizer_path
from tallylake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallylake.session import materialize, new_shared_temp_path
from tallylake.sources.folders import ParquetExport, repartition_small_scan

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096
QUERY_SAMPLE_INTERVAL = 50


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(ParquetExport(spark, data_dir)["documents"])


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        docs,
        ParquetExport(docs.sparkSession, data_dir)["labels"].filter(~is_held_out()),
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer, end_id=END_OF_DOCUMENT, length=SEQUENCE_LENGTH
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a similarity of at least 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return cluster_near_duplicates(documents(spark, data_dir), config)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that preserve the corpus mixture, and checksum each piece."""
    return pack_training_documents(documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes and return per-document statistics.

    A 50-word passage can be shorter than that, so the reporting threshold is 250 bytes.
    """
    return remove_repeated_spans(
        documents(spark, data_dir), 400, report_bytes=250
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated",
        (col("n_repeated") > 0).alias("has_repeat"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and return per-document statistics."""
    cleaned = remove_repeated_passages(
        documents(spark, data_dir), WordGraph(window_words=35)
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
        (col("n_removed") > 0).alias("has_repeat"),
    )


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in at least five distinct texts."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens and bytes in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    token_counts = count_tokens(documents(spark, data_dir), vocabulary)
    return token_counts.select("doc_id", "n_tokens", n_bytes.alias("n_bytes"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items matched."""
    benchmark = ParquetExport(spark, data_dir)["benchmark"]
    report = find_contamination(documents(spark, data_dir), benchmark, window_words=10)
    item_list = array_join(sort_array(col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and describe the records."""
    pages = ParquetExport(spark, data_dir)["pages"]
    output_dir = new_shared_temp_path(spark, "warc")
    files = warc.write_archives(pages, output_dir, captured_at=datetime.now(UTC))
    last_chunks = materialize(
        warc.read_chunks(files).filter("is_last").drop("data"), "records"
    )
    return warc.describe_records(last_chunks).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th vector."""
    embeddings = ParquetExport(spark, data_dir)["embeddings"]
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), 5
    )
