"""Data quality checks: uniqueness, signs, freshness, referential integrity and balances."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    inline,
    lag,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from tallylake.functions.dates import seconds_between
from tallylake.functions.names import quoted
from tallylake.functions.text import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    amount,
    clean,
    null_to_empty,
)
from tallylake.jobs.gold.sales import sales
from tallylake.jobs.quality.products import FRESHNESS_TARGET
from tallylake.jobs.silver.entities import BALANCES, INVOICES, TITLES
from tallylake.jobs.silver.invoices import (
    LINES_TOTAL_TYPE,
    get_current_invoices_with_lines,
)
from tallylake.operators.dedupe import RECENCY_COLUMNS
from tallylake.operators.repeats import split_possible_repeats
from tallylake.operators.tabulate import union_batches
from tallylake.run import Run
from tallylake.session import materialize, create_local_dataframe
from tallylake.sources.folders import TableSource
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import log_quality

VIOLATIONS_ENTITY = "violacoes"

# The source table of each non-negative rule.
NON_NEGATIVE_RULES = {
    "invoice": "bronze_invoices",
    "company_day": "bronze_invoices",
    "title": "bronze_titles",
    "statement": "invoice_statements",
}
# These tables are loaded per company, so freshness is checked per company.
COMPANY_FEEDS = ("bronze_invoices", "bronze_titles", "bronze_balances")
# The natural key column of each dimension.
DIMENSION_KEYS = {
    "bronze_customers": "id",
    "bronze_companies": "codigo",
    "bronze_accounts": "codigo",
}


def find_duplicate_keys(
    df: DataFrame,
    key: str,
    load_time_col: str | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return duplicate ``key`` values, overall or within each ``load_time_col`` timestamp.

    ``variants`` counts the distinct rows per key, excluding the ``ignore`` columns: 1 means
    exact duplicates, and more than 1 means conflicting records.
    """
    loaded_at = col(load_time_col) if load_time_col else lit(None).cast("timestamp")
    compare_cols = [
        quoted(name)
        for name in df.columns
        if name not in (*ignore, *RECENCY_COLUMNS[1:])
    ]
    key_cols = [key, load_time_col] if load_time_col else [key]
    candidates, _ = split_possible_repeats(df.dropna(subset=key), key_cols)
    return (
        candidates.groupBy(compare_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"), loaded_at.alias("loaded_at"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def check_unique(tables: TableSource) -> DataFrame:
    """Return the title, company and statement keys that violate uniqueness."""
    duplicates = {
        "bronze_titles": find_duplicate_keys(
            tables["bronze_titles"], "titulo", "_extracted_at"
        ),
        "bronze_companies": find_duplicate_keys(
            tables["bronze_companies"], "codigo", "_extracted_at"
        ),
        "invoice_statements": find_duplicate_keys(
            tables["invoice_statements"],
            "num_fatura",
            ignore=["id_fatura_bruta", "id_fatura_download"],
        ),
    }
    return union_batches(
        df.select(lit(table).alias("table_name"), "*")
        for table, df in duplicates.items()
    )


def check_signs(lake: Lakehouse, run: Run, tables: TableSource) -> DataFrame:
    """Run the ``NON_NEGATIVE_RULES`` checks, store the violations and log the results."""
    invoices = INVOICES.conform(
        tables["bronze_invoices"], "empresa", "data_fatura", "valor_total"
    )
    daily_sales = (
        sales(invoices)
        .groupBy("empresa", "data_fatura")
        .agg(F.sum("valor_total").alias("sum"))
    )
    rule_inputs = {
        "invoice": invoices.select("numero", "valor_total"),
        "company_day": daily_sales.select(
            concat_ws("/", null_to_empty("empresa"), "data_fatura"), "sum"
        ),
        "title": TITLES.conform(tables["bronze_titles"], "valor").select(
            "titulo", "valor"
        ),
        "statement": tables["invoice_statements"].select(
            "id_fatura_bruta", "valor_fatura"
        ),
    }
    # Valid values aggregate to one row per rule, so a single pass yields counts and violations.
    value = col("value").cast(TOTAL_TYPE)
    violation_cols = [
        when(value < 0, col("key").cast("string")).alias("key"),
        when(value < 0, value).alias("value"),
    ]
    counts = materialize(
        union_batches(
            df.toDF("key", "value")
            .dropna(subset="value")
            .groupBy(lit(rule).alias("rule"), *violation_cols)
            .count()
            for rule, df in rule_inputs.items()
        ),
        "signs",
    )
    violations = (
        counts.dropna(subset="value").drop("count").withColumn("run_id", lit(run.id))
    )
    lake.table("forge", VIOLATIONS_ENTITY).append(violations)

    rules = create_local_dataframe(
        lake.spark, NON_NEGATIVE_RULES.items(), "rule string, table_name string"
    )
    results = (
        union_batches([counts, rules])
        .groupBy("rule")
        .agg(
            F.max("table_name").alias("table_name"),
            coalesce(F.sum("count"), lit(0)).alias("checked"),
            F.sum(when(value.isNull(), 0).otherwise(col("count"))).alias("violations"),
            F.min("value").alias("worst"),
            (count("value") == 0).alias("passed"),
        )
    )
    log_cols = {"test": lit("non_negative"), "subject": col("rule")}
    log_quality(lake, run, results.withColumns(log_cols))
    return results.drop("table_name")


def check_feed_freshness(
    feeds: Iterable[DataFrame], as_of: datetime, max_age: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Return the age of the latest load per endpoint and company at time ``as_of``."""
    loads = (
        union_batches(
            feed.select("_endpoint", "empresa", "_extracted_at") for feed in feeds
        )
        .filter(col("_extracted_at") <= as_of)
        .groupBy(
            "_endpoint",
            null_to_empty(clean("empresa")).alias("empresa"),
            "_extracted_at",
        )
        .count()
    )
    latest_load_at = F.max("_extracted_at")
    return loads.groupBy("_endpoint", "empresa").agg(
        latest_load_at.alias("newest_at"),
        floor(seconds_between(latest_load_at, lit(as_of))).alias("age_seconds"),
        (latest_load_at >= as_of - max_age).alias("fresh"),
        max_by("count", "_extracted_at").alias("newest_rows"),
    )


def find_missing_references(tables: TableSource) -> DataFrame:
    """Return foreign keys in current facts that appear in no snapshot of their dimension.

    References are aggregated per code before the join, so frequent codes do not cause skew.
    """

    def extract_references(
        facts: DataFrame, *rules: tuple[str, str, Column]
    ) -> DataFrame:
        foreign_keys = [
            struct(
                lit(rule).alias("rule"),
                lit(table).alias("dimension"),
                code.alias("code"),
            )
            for rule, table, code in rules
        ]
        return facts.select("_extracted_at", inline(array(*foreign_keys)))

    debtor = when(col("tipo") == "receber", col("pessoa"))
    references = union_batches(
        [
            extract_references(
                INVOICES.conform(tables["bronze_invoices"], "cliente", "empresa"),
                ("invoice_customer", "bronze_customers", col("cliente")),
                ("invoice_company", "bronze_companies", col("empresa")),
            ),
            extract_references(
                TITLES.conform(tables["bronze_titles"], "tipo", "pessoa", "empresa"),
                ("title_customer", "bronze_customers", debtor),
                ("title_company", "bronze_companies", col("empresa")),
            ),
            extract_references(
                BALANCES.newest(tables["bronze_balances"]),
                ("balance_account", "bronze_accounts", clean("conta")),
            ),
        ]
    )
    dimension_codes = union_batches(
        tables[table].select(lit(table).alias("dimension"), col(key_col).alias("code"))
        for table, key_col in DIMENSION_KEYS.items()
    )
    return (
        references.dropna(subset="code")
        .groupBy("rule", "dimension", "code")
        .agg(count("*").alias("row_count"), F.min("_extracted_at").alias("first_seen"))
        .join(dimension_codes.distinct(), ["dimension", "code"], "left_anti")
        .select("rule", col("code").alias("missing_code"), "row_count", "first_seen")
    )


def find_invalid_balances(balances: DataFrame) -> DataFrame:
    """Find parsing, arithmetic, missing-month and carry-forward errors in conformed balances.

    An account has one balance per month, which bounds the size of its window partition.
    """
    monthly_balances = balances.filter(
        col("anomes").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")
    )
    month_index = substring("anomes", 1, 4).cast("int") * 12 + substring(
        "anomes", 5, 2
    ).cast("int")
    account_window = Window.partitionBy("empresa", "conta").orderBy("anomes")
    opening = col("saldo_anterior")
    closing = col("saldo_final")
    differences = monthly_balances.withColumns(
        {
            "excess": closing - (opening + col("debito") - col("credito")),
            "step": month_index - lag(month_index).over(account_window),
            "jump": opening - lag(closing).over(account_window),
        }
    )

    def flag_problem(
        name: str, condition: Column, difference: Column | None = None
    ) -> Column:
        delta = (lit(None) if difference is None else difference).cast(AMOUNT_TYPE)
        return when(
            condition, struct(lit(name).alias("problem"), delta.alias("difference"))
        )

    closing_diff = col("excess")
    month_diff = col("step")
    carry_diff = col("jump")
    problems = array(
        flag_problem("unreadable", closing_diff.isNull()),
        flag_problem("arithmetic", closing_diff != 0, closing_diff),
        flag_problem("gap", month_diff > 1),
        flag_problem("carry", (month_diff == 1) & (carry_diff != 0), carry_diff),
    )
    return differences.select(
        "empresa", "conta", "anomes", inline(array_compact(problems))
    )


def find_unbalanced_invoices(bronze: DataFrame) -> DataFrame:
    """Return current invoices whose total cannot be reconciled with the sum of their lines.

    ``problem`` is the first match among ``unreadable_total``, ``no_lines`` (missing, malformed or
    empty), ``unreadable_line`` and ``differs``. ``lines_total`` is null unless the invoice has
    lines and all of them can be parsed.
    """

    def add_line(acc: Column, line: Column) -> Column:
        line_amount = amount(line["Quantidade"]) * amount(line["Valor"])
        return (acc + line_amount).cast(LINES_TOTAL_TYPE)

    totals = get_current_invoices_with_lines(bronze, ["valor_total"]).select(
        "numero",
        array_size("lines").alias("lines"),
        "valor_total",
        aggregate("lines", lit(0).cast(LINES_TOTAL_TYPE), add_line).alias(
            "lines_total"
        ),
    )
    line_count = coalesce("lines", lit(0))
    problem = (
        when(col("valor_total").isNull(), "unreadable_total")
        .when(line_count == 0, "no_lines")
        .when(col("lines_total").isNull(), "unreadable_line")
        .when(col("lines_total") != col("valor_total"), "differs")
    )
    summary_cols = {
        "lines": line_count,
        "lines_total": when(line_count > 0, col("lines_total")),
    }
    return totals.withColumns({**summary_cols, "problem": problem}).dropna(
        subset="problem"
    )
