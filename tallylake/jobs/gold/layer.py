"""Publish the Gold layer as data products, validating each against its stored descriptor."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallylake.jobs.gold import accounts, funnel, receivables, sales
from tallylake.jobs.gold.products import GOLD_PRODUCTS
from tallylake.jobs.publishing import publish_products
from tallylake.jobs.quality.products import DataProduct
from tallylake.jobs.silver.entities import STANDARD_ENTITIES
from tallylake.jobs.silver.invoices import (
    invoice_lines,
    get_current_invoices_with_lines,
)
from tallylake.run import Run
from tallylake.session import run_concurrently, materialize
from tallylake.sources.folders import TableSource
from tallylake.storage.lakehouse import Lakehouse


def publish_gold(
    lake: Lakehouse,
    run: Run,
    tables: TableSource,
    descriptors: Iterable[DataProduct] = (),
) -> DataFrame:
    """Overwrite every metric table, run its data quality tests and return the results.

    Metrics also count the titles and invoices that Silver quarantines, under ``no_date`` or
    ``unreadable``. They are therefore built from all current rows, which are conformed once.
    Additional ``descriptors`` override the defaults if they have a higher version.
    """
    conform_tasks = [
        partial(materialize, entity.conform(tables[entity.source]), entity.target)
        for entity in STANDARD_ENTITIES
    ]
    customers, titles, invoices, balances, chart = run_concurrently(
        lake.spark, conform_tasks
    )
    lines = invoice_lines(get_current_invoices_with_lines(tables["bronze_invoices"]))
    phases = tables["opportunity_phases"]
    today = run.today
    last_year_start = date(today.year - 1, 1, 1)
    builders: Mapping[str, Callable[[], DataFrame]] = {
        "gold_sales_kpi": partial(sales.daily_sales, invoices),
        "gold_account_paths": partial(accounts.account_paths, chart),
        "gold_trial_balance": partial(accounts.trial_balance, balances, chart),
        "gold_opportunity_funnel": partial(funnel.opportunity_funnel, phases),
        "gold_seller_results": partial(funnel.seller_results, phases),
        "gold_product_ranking": partial(sales.product_ranking, lines),
        "gold_region_totals": partial(sales.region_totals, invoices, customers),
        "gold_active_customers": partial(sales.active_customers, invoices),
        "gold_customer_statement": partial(receivables.customer_statement, titles),
        "gold_financial_position": partial(
            receivables.financial_position, customers, titles, today
        ),
        "gold_collections_summary": partial(
            receivables.collections_summary, titles, today
        ),
        "gold_collection_speed": partial(receivables.collection_speed, titles),
        "gold_cash_schedule": partial(receivables.cash_schedule, titles),
        "gold_month_end_receivables": partial(
            receivables.month_end_receivables, titles, last_year_start, today
        ),
        "gold_invoice_reconciliation": partial(
            receivables.reconcile_invoices, invoices, titles
        ),
    }
    return publish_products(
        lake, run, [*GOLD_PRODUCTS.values(), *descriptors], builders, tables
    )
