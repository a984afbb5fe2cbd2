"""Accounts receivable and payable metrics, built from conformed titles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tallylake.functions.text import TOTAL_TYPE, null_to_empty, total
from tallylake.operators.sequences import (
    RUNNING,
    with_sequence_columns,
    segment_hot_keys,
)
from tallylake.session import materialize

POSITION_ENTITY = "posicao_financeira"
COLLECTIONS_ENTITY = "resumo_cobranca"
STATEMENT_ENTITY = "extrato_clientes"

# Maximum days overdue (inclusive) for each ageing bucket.
AGEING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}
OLDEST_BUCKET = "over_90"
UNDATED_BUCKET = "no_date"


def filter_receivables(titles: DataFrame) -> DataFrame:
    return titles.filter(col("tipo") == "receber")


def open_titles(titles: DataFrame) -> DataFrame:
    """Return titles with a positive outstanding amount, added as the ``remainder`` column."""
    return titles.withColumn("remainder", _outstanding_amount()).filter(
        col("remainder") > 0
    )


def financial_position(
    customers: DataFrame, titles: DataFrame, today: date
) -> DataFrame:
    """Compute the billed, settled, outstanding and overdue amounts for each customer."""
    outstanding = _outstanding_amount()
    is_overdue = (outstanding > 0) & (col("data_vencimento") < today)
    customer_totals = (
        filter_receivables(titles)
        .dropna(subset="valor")
        .groupBy(col("pessoa").alias("id"))
        .agg(
            count("*").alias("titles"),
            total("valor").alias("billed"),
            total("valor_pago").alias("settled"),
            total(outstanding).alias("open_amount"),
            total(when(is_overdue, outstanding)).alias("overdue_amount"),
        )
    )
    return customers.select("id", "nome").join(customer_totals, "id", "left").fillna(0)


def collections_summary(titles: DataFrame, today: date) -> DataFrame:
    """Aggregate open receivables by company and ageing bucket."""
    days_overdue = date_diff(lit(today), "data_vencimento")
    bucket = when(days_overdue.isNull(), UNDATED_BUCKET)
    for name, max_days in AGEING_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return (
        open_titles(filter_receivables(titles))
        .withColumn("bucket", bucket.otherwise(OLDEST_BUCKET))
        .groupBy(null_to_empty("empresa").alias("empresa"), "bucket")
        .agg(
            count("*").alias("titles"),
            count_distinct("pessoa").alias("debtors"),
            total("remainder").alias("open_amount"),
        )
    )


def cash_schedule(titles: DataFrame) -> DataFrame:
    """Sum open receivables and payables by due date, with a running net total per company.

    The running sum is computed over daily totals, so each window partition has one row per date.
    """
    is_inflow = col("tipo") == "receber"
    daily_totals = (
        open_titles(titles)
        .dropna(subset="data_vencimento")
        .groupBy(
            null_to_empty("empresa").alias("empresa"),
            col("data_vencimento").alias("due_date"),
        )
        .agg(
            total(when(is_inflow, col("remainder"))).alias("inflow"),
            total(when(~is_inflow, col("remainder"))).alias("outflow"),
        )
    )
    window = Window.partitionBy("empresa").orderBy("due_date")
    return daily_totals.withColumn(
        "running_net", F.sum(col("inflow") - col("outflow")).over(window)
    )


def month_end_receivables(titles: DataFrame, first: date, last: date) -> DataFrame:
    """Compute month-end open and overdue receivables per company, for months ``first`` to ``last``.

    A title is open from its issue date until any payment is made. Titles are pre-aggregated by
    month range before the ranges are exploded into months, which limits the row fan-out.
    """
    range_start = greatest("data_emissao", lit(first))
    range_end = least(add_months("data_pagamento", -1), lit(last))
    range_totals = (
        filter_receivables(titles)
        .dropna(subset=["valor", "data_emissao"])
        .groupBy(
            null_to_empty("empresa").alias("empresa"),
            trunc(range_start, "month").alias("opens"),
            trunc(range_end, "month").alias("closes"),
            trunc(date_add("data_vencimento", 1), "month").alias("overdue_from"),
        )
        .agg(count("*").alias("titles"), F.sum("valor").alias("amount"))
    )
    months = sequence("opens", "closes", expr("INTERVAL 1 MONTH"))
    month = col("month")
    return (
        range_totals.withColumn(
            "month", explode(when(col("opens") <= col("closes"), months))
        )
        .groupBy("empresa", last_day(month).alias("month_end"))
        .agg(
            F.sum("titles").alias("open_titles"),
            total("amount").alias("open_amount"),
            total(when(month >= col("overdue_from"), col("amount"))).alias(
                "overdue_amount"
            ),
        )
    )


def collection_speed(titles: DataFrame) -> DataFrame:
    """Compute collection time and on-time payment counts by company and payment month.

    ``days_to_pay`` is the average number of days from issue to payment, weighted by the amount
    paid, so it measures how long the company's cash is tied up.
    """
    paid_amount = col("valor_pago")
    days_to_pay = date_diff("data_pagamento", "data_emissao")
    is_on_time = col("data_pagamento") <= col("data_vencimento")
    return (
        filter_receivables(titles)
        .filter((paid_amount > 0) & (days_to_pay >= 0))
        .groupBy(
            null_to_empty("empresa").alias("empresa"),
            trunc("data_pagamento", "month").alias("month_start"),
        )
        .agg(
            count("*").alias("paid_titles"),
            count_if(is_on_time).alias("on_time_titles"),
            total(paid_amount).alias("collected"),
            (
                F.sum(paid_amount * days_to_pay).cast("double")
                / F.sum(paid_amount).cast("double")
            ).alias("days_to_pay"),
        )
    )


def reconcile_invoices(invoices: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the invoice numbers with missing, orphaned or mismatched receivables."""
    receivable_totals = (
        filter_receivables(titles)
        .dropna(subset="fatura")
        .groupBy(col("fatura").alias("numero"))
        .agg(
            count("*").alias("titles"),
            count("valor").alias("readable"),
            F.sum("valor").cast(TOTAL_TYPE).alias("title_amount"),
        )
    )
    invoice_totals = invoices.select(
        "numero",
        col("valor_total").alias("invoice_amount"),
        lit(True).alias("is_invoiced"),
    )
    invoice_amount = col("invoice_amount")
    title_count = col("titles")
    problem = (
        when(col("is_invoiced").isNull(), "no_invoice")
        .when(title_count.isNull(), "no_titles")
        .when(invoice_amount.isNull() | (col("readable") < title_count), "unreadable")
        .when(invoice_amount != col("title_amount"), "mismatch")
    )
    return (
        invoice_totals.join(receivable_totals, "numero", "full")
        .select(
            "numero",
            problem.alias("problem"),
            "invoice_amount",
            "titles",
            "title_amount",
        )
        .dropna(subset="problem")
        .fillna({"titles": 0})
    )


def customer_statement(titles: DataFrame) -> DataFrame:
    """List each customer's charges and payments across companies, with a running ``balance``.

    A receivable with a customer, amount and issue date produces a charge. If it also has a payment
    date and a non-zero paid amount, it produces a payment with the opposite sign. Lines are
    numbered by date, charges first, then by title. To limit skew, high-volume customers are split
    into date ranges, each offset by the totals of the preceding ranges.
    """

    def build_movement(kind: str, date_column: str, amount: Column) -> Column:
        date_and_kind = col(date_column).alias("movement_date"), lit(kind).alias("kind")
        return struct(*date_and_kind, amount.alias("amount"))

    charge = build_movement("charge", "data_emissao", col("valor"))
    is_paid = col("data_pagamento").isNotNull() & (col("valor_pago") != 0)
    payment = when(
        is_paid, build_movement("payment", "data_pagamento", -col("valor_pago"))
    )
    receivables = filter_receivables(titles).dropna(
        subset=["pessoa", "valor", "data_emissao"]
    )
    movement_columns = inline(array_compact(array(charge, payment)))
    movements = materialize(
        receivables.select("pessoa", "titulo", movement_columns), "movements"
    )

    order_by = ["movement_date", "kind", "titulo"]
    segmented = segment_hot_keys(movements, ["pessoa"], order_by[0])
    numbered = with_sequence_columns(segmented, ["pessoa"], order_by).withColumnRenamed(
        RUNNING, "line_no"
    )
    running_totals = with_sequence_columns(
        numbered, ["pessoa"], order_by, weight=col("amount")
    )
    balance = col(RUNNING).cast(TOTAL_TYPE).alias("balance")
    return running_totals.select(
        "pessoa", "line_no", "movement_date", "titulo", "kind", "amount", balance
    )


def _outstanding_amount() -> Column:
    return col("valor") - col("valor_pago")
