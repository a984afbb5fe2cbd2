"""Land API responses as JSON files and read them back using a declared field mapping."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lit,
    map_keys,
    sort_array,
)

from tallylake.functions.json_values import Json
from tallylake.functions.text import amount, day
from tallylake.operators.envelopes import explode_records, with_verdict

FILE_SCHEMA = "reply_id bigint, http_status int, body string"

# JSON value parser for each declared type. Values that cannot be parsed become null.
FIELD_PARSERS: dict[str, Callable[[Json], Column]] = {
    "text": lambda value: value.cast("string"),
    "day": lambda value: day(value.cast("string")),
    "amount": lambda value: amount(value.cast("string")),
    "boolean": lambda value: value.boolean,
}

# Sales order fields: column name -> (record key, declared type).
ORDER_FIELD_MAPPING = {
    "numero": ("Número", "text"),
    "cliente": ("Cliente", "text"),
    "data_emissao": ("Data Emissão", "day"),
    "valor_total": ("Valor.Total", "amount"),
    "aprovado": ("Aprovado", "boolean"),
}


@dataclass(frozen=True)
class ResponseFileSource:
    """A JSON Lines folder. Bodies are stored as strings, so they may be malformed or multiline."""

    spark: SparkSession
    folder: str

    def land(self, responses: DataFrame) -> None:
        responses.select("reply_id", "http_status", "body").write.json(
            self.folder, mode="append"
        )

    def read(self) -> DataFrame:
        return self.spark.read.json(self.folder, schema=FILE_SCHEMA, mode="FAILFAST")

    def unsound(self) -> DataFrame:
        """Return invalid responses to quarantine, with their raw body, error and source file."""
        responses = self.read().withColumn("_source_file", col("_metadata.file_path"))
        invalid_df = with_verdict(responses).dropna(subset="error")
        return invalid_df.select("reply_id", "error", "body", "_source_file")

    def records(self, field_mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
        """Return typed records from the valid responses; ``extra_keys`` lists undeclared keys."""
        record = col("record")
        declared_keys = lit([key for key, _ in field_mapping.values()])
        extra_keys = sort_array(array_except(map_keys(record), declared_keys))
        return explode_records(self.read(), "map<string,variant>").select(
            "reply_id",
            "record_pos",
            *[
                FIELD_PARSERS[dtype](Json(record[key])).alias(name)
                for name, (key, dtype) in field_mapping.items()
            ],
            array_join(extra_keys, ",").alias("extra_keys"),
        )
