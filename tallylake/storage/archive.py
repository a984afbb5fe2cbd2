"""Raw payload archive, used to audit and rebuild the Bronze layer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, octet_length

from tallylake.functions.dates import utc_date
from tallylake.functions.text import null_to_empty
from tallylake.run import Run
from tallylake.sources.folders import read_folder
from tallylake.storage.tables import rebalance_for_write, create_observed_writer

RETENTION_MONTHS = 2

PARTITION_COLUMNS = ["_source_endpoint", "ingest_date"]
SCHEMA = (
    "reply_id bigint, environment string, parameter_key string, elapsed_ms int, http_status int, "
    "body string, _ingested_at timestamp, _process_id string, _source_endpoint string, "
    "ingest_date date"
)


def to_archive_rows(replies: DataFrame, run: Run) -> DataFrame:
    """Convert replies with a non-null body to the archive schema, regardless of HTTP status."""
    return replies.dropna(subset="body").select(
        "reply_id",
        "environment",
        "parameter_key",
        "elapsed_ms",
        "http_status",
        "body",
        col("fetched_at").alias("_ingested_at"),
        lit(run.id).alias("_process_id"),
        col("endpoint").alias("_source_endpoint"),
        utc_date("fetched_at").alias("ingest_date"),
    )


def retention_report(
    payloads: DataFrame, today: date, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Report each partition's size and whether it is past retention. Nothing is deleted."""
    partition_sizes = payloads.groupBy(
        col("_source_endpoint").alias("endpoint"), "ingest_date"
    ).agg(count("*").alias("payloads"), F.sum(octet_length("body")).alias("body_bytes"))
    return partition_sizes.withColumns(
        {
            "expires_on": add_months("ingest_date", retention_months),
            "expired": col("ingest_date") < add_months(lit(today), -retention_months),
        }
    )


@dataclass(frozen=True)
class PayloadArchive:
    """Parquet dataset of raw reply bodies, partitioned by endpoint and ingestion date."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return read_folder(self.spark, self.folder, SCHEMA) is not None

    def add(self, replies: DataFrame, run: Run) -> int:
        """Append replies that are not already archived and return the number of rows written."""
        payloads = to_archive_rows(replies, run)
        if (archive_df := read_folder(self.spark, self.folder, SCHEMA)) is not None:
            min_date, max_date = payloads.agg(
                F.min("ingest_date"), F.max("ingest_date")
            ).first()
            in_range_df = archive_df.filter(
                col("ingest_date").between(min_date, max_date)
            )
            payloads = payloads.join(in_range_df, "reply_id", "left_anti")
        writer, observation = create_observed_writer(
            rebalance_for_write(payloads, PARTITION_COLUMNS)
        )
        writer.parquet(self.folder, mode="append", partitionBy=PARTITION_COLUMNS)
        return observation.get["rows"]

    def payloads(self) -> DataFrame:
        """Read all archived payloads, adding each row's file path as ``_source_file``."""
        archive_df = self.spark.read.schema(SCHEMA).parquet(self.folder)
        return archive_df.withColumns(
            {
                # Spark reads an empty partition value back as null.
                "_source_endpoint": null_to_empty("_source_endpoint"),
                "_source_file": col("_metadata.file_path"),
            }
        )

    def replies(self) -> DataFrame:
        """Return the archived payloads with reply column names, ready for replay."""
        return self.payloads().withColumnsRenamed(
            {"_source_endpoint": "endpoint", "_ingested_at": "fetched_at"}
        )
