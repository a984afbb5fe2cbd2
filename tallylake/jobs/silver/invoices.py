"""Silver invoice transformations: line parsing and joins to companies and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct, when

from tallylake.functions.json_values import Json, unmask_numbers, with_parsed_json
from tallylake.functions.text import amount, clean
from tallylake.jobs.silver.entities import (
    CUSTOMERS,
    INVOICES,
    RAW_COLUMN,
    flag_rejected_rows,
    overwrite_silver_and_quarantine,
)
from tallylake.operators.history import join_as_of_day
from tallylake.operators.skew import find_hot_keys, lookup
from tallylake.run import Run
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import logged

LINES_ENTITY = "itens_fatura"
LINES_TOTAL_TYPE = "decimal(36,4)"
# Invoice header columns that are copied to every line.
HEADER_COLUMNS = ("cliente", "data_fatura")

_LINE_SCHEMA = "struct<Produto: string, Quantidade: string, Valor: string>"


def get_current_invoices_with_lines(
    bronze: DataFrame, header_cols: Sequence[str] = HEADER_COLUMNS
) -> DataFrame:
    """Return current invoices with ``lines``, flagging any whose ``itens`` is not a JSON array."""
    return parse_invoice_lines(
        INVOICES.newest(bronze), *map(INVOICES.read, header_cols)
    )


def parse_invoice_lines(invoices: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``numero``, ``extra_cols``, parsed ``lines`` and rejection details per Bronze row."""
    parsed = with_parsed_json(invoices, col("itens"), "lines", plain_numbers=True)
    invoices_with_lines = parsed.select(
        "numero",
        *extra_cols,
        Json.parsed("lines").list_objects(_LINE_SCHEMA).alias("lines"),
        struct("numero", "itens", "_extracted_at").alias(RAW_COLUMN),
    )
    is_malformed = col("lines").isNull() & clean(f"{RAW_COLUMN}.itens").isNotNull()
    return flag_rejected_rows(
        invoices_with_lines, when(is_malformed, "itens is no JSON list")
    )


def invoice_lines(listed: DataFrame) -> DataFrame:
    """Explode the output of :func:`get_current_invoices_with_lines` into one typed row per line."""
    lines = listed.select("*", posexplode("lines").alias("position", "line"))
    return lines.select(
        build_line_struct(col("line"), col("position")).alias("line")
    ).select("line.*")


def build_line_struct(line: Column, position: Column) -> Column:
    """Build the Silver row struct for the invoice line at a zero-based ``position``."""
    quantity = amount(line["Quantidade"])
    price = amount(line["Valor"])
    return struct(
        "numero",
        (position + 1).alias("line_no"),
        *HEADER_COLUMNS,
        clean(unmask_numbers(line["Produto"])).alias("produto"),
        quantity.alias("quantidade"),
        price.alias("valor_unitario"),
        (quantity * price).alias("valor_linha"),
    )


def refine_invoice_lines(lake: Lakehouse, run: Run, bronze: DataFrame) -> DataFrame:
    """Overwrite the Silver lines table and the quarantine of invoices with malformed lines."""
    invoices = get_current_invoices_with_lines(bronze)
    with logged(lake, run, f"refine_{LINES_ENTITY}", "silver", LINES_ENTITY) as task:
        task.rows_written = overwrite_silver_and_quarantine(
            lake, LINES_ENTITY, invoices, invoice_lines
        )
    return lake.table("silver", LINES_ENTITY).read()


def join_dimensions(
    invoices: DataFrame, companies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join Bronze company and customer names to current invoices, flagging unmatched keys."""
    latest_record = F.max(struct("_extracted_at", clean("razao_social").alias("name")))
    company_names = companies.groupBy(col("codigo").alias("empresa")).agg(
        latest_record["name"].alias("razao_social"), lit(True).alias("company_found")
    )
    customer_names = CUSTOMERS.conform(customers, "nome", "regiao").select(
        col("id").alias("cliente"), "nome", "regiao", lit(True).alias("customer_found")
    )
    enriched = INVOICES.conform(invoices, "empresa", "cliente")
    for join_key, dimension in (
        ("empresa", company_names),
        ("cliente", customer_names),
    ):
        hot_keys = find_hot_keys(invoices, [clean(join_key)])
        enriched = lookup(
            enriched, dimension, [join_key], spread_by=["numero"], hot=hot_keys
        )
    return enriched.fillna(False, ["company_found", "customer_found"]).select(
        "numero", *company_names.columns, *customer_names.columns
    )


def with_customer_status(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's status and credit limit as of the invoice date to each current invoice."""
    snapshots = customers.select(
        col("id").alias("cliente"),
        col("_extracted_at").alias("snapshot_at"),
        CUSTOMERS.read("situacao"),
        CUSTOMERS.read("limite_credito"),
    )
    facts = INVOICES.conform(invoices, "cliente", "data_fatura").drop("_extracted_at")
    hot_keys = find_hot_keys(
        invoices, [INVOICES.read("cliente"), INVOICES.read("data_fatura")]
    )
    return join_as_of_day(
        facts,
        snapshots,
        "cliente",
        "data_fatura",
        "snapshot_at",
        spread_by=["numero"],
        hot=hot_keys,
    ).select(*facts.columns, *snapshots.columns[1:])
