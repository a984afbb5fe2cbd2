"""Workflow steps a scheduler runs against a project's lakehouse, from ingestion to monitoring."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallylake.config import LOAD_KINDS, Project
from tallylake.jobs.end_to_end import sales_store
from tallylake.jobs.gold.layer import publish_gold
from tallylake.jobs.gold.products import GOLD_PRODUCTS
from tallylake.jobs.gold.sales_totals import SalesTotals
from tallylake.jobs.ingestion.api_load import ApiLoader, Load
from tallylake.jobs.ingestion.feeds import ingest
from tallylake.jobs.ingestion.mirrors import (
    CUSTOMER_FIELDS,
    get_customer_mirror,
    extract_customers_from_bronze,
    get_statement_mirror,
)
from tallylake.jobs.ingestion.run_reports import AUDIT_ENTITY, audit, preview
from tallylake.jobs.ingestion.sources import BRONZE_SOURCES
from tallylake.jobs.ingestion.typed_load import load_typed
from tallylake.jobs.models.late_payment import late_payment_scores
from tallylake.jobs.models.lead_conversion import lead_conversion_scores
from tallylake.jobs.models.revenue import forecast_revenue
from tallylake.jobs.monitoring import api_replies, job_runs
from tallylake.jobs.monitoring.tables import count_bronze_rows
from tallylake.jobs.publishing import publish, publish_products
from tallylake.jobs.quality import columns, rules
from tallylake.jobs.silver import customers, entities, invoices, leads, matching
from tallylake.jobs.silver.dimensions import conform_dimensions
from tallylake.jobs.silver.refresh import (
    lines_store,
    refresh_invoice_lines,
    refresh_silver,
    silver_store,
)
from tallylake.plans.coverage import (
    find_coverage_gaps,
    reconcile_with_replies,
    reopen_premature,
)
from tallylake.plans.periods import DateRange
from tallylake.plans.requests import resolve_company_codes, plan_requests
from tallylake.run import Run
from tallylake.storage.archive import retention_report
from tallylake.storage.logs import JOB_LOG_ENTITY, QUALITY_LOG_ENTITY, logged
from tallylake.streaming.inbox import Inbox
from tallylake.streaming.loads import MonthlySales, StatementUpsert, TitleIngestion
from tallylake.streaming.monitors import EndpointErrors, Outages, TaskStatus

# Scoring horizon for receivables and lookback window for leads.
PREDICTION_SPAN = timedelta(days=90)
FORECAST_DAYS = 28

STREAM_JOBS = {
    "titles": TitleIngestion,
    "statements": StatementUpsert,
    "sales": MonthlySales,
    "errors": EndpointErrors,
    "outages": Outages,
    "tasks": TaskStatus,
}


def load_full(project: Project, run: Run) -> Load:
    """Append a snapshot of each full-load endpoint, upsert customers and audit the run."""
    with logged(project.lake, run, "load_full", "bronze", "api") as task:
        loader = _create_loader(project, run)
        load = loader.load_full(project.environments(), project.slicers("full"))
        if "clientes" in load.rows:
            bronze_customers = loader.saved_rows("clientes", CUSTOMER_FIELDS).dropna(
                subset="id"
            )
            get_customer_mirror(project.lake).merge(
                extract_customers_from_bronze(bronze_customers), run
            )
        audit(load, project.lake.table("forge", AUDIT_ENTITY), run)
        task.rows_written = sum(load.rows.values())
    return load


def load_incremental(
    project: Project, run: Run, date_range: DateRange, *, refresh: bool = False
) -> Load:
    """Load pending slices in ``date_range``. ``refresh`` also reloads prematurely closed slices."""
    with logged(project.lake, run, "load_incremental", "bronze", "api") as task:
        if refresh:
            reopen_premature(project.lake.ledger(), run)
        load = _create_loader(project, run).load_incremental(
            project.companies(),
            start=date_range.start,
            end=date_range.end,
            slicers=project.slicers("incremental", "weekly"),
        )
        audit(load, project.lake.table("forge", AUDIT_ENTITY), run, "incremental")
        task.rows_written = sum(load.rows.values())
    return load


def dry_run(project: Project, run: Run, date_range: DateRange) -> DataFrame:
    """Preview the first records an incremental load would fetch, without writing them."""
    slicers = project.slicers("incremental", "weekly")
    plan = plan_requests(project.companies(), date_range, slicers)
    return preview(
        _create_loader(project, run), plan, project.lake.ledger().entries(), slicers
    )


def rehearse(
    project: Project, run: Run, date_range: DateRange, recorded_responses: DataFrame
) -> DataFrame:
    """Simulate requests for ``date_range`` with recorded responses and return per-endpoint stats.

    Uses the project's timeouts, retry limits and rules, so it can preview the effect of changing
    them. Nothing is written.
    """
    plan = plan_requests(project.companies(), date_range, project.slicers(*LOAD_KINDS))
    loader = ApiLoader(
        project.lake,
        project.rehearsal(recorded_responses),
        run,
        project.retry,
        project.rules,
    )
    per_endpoint = loader.fetch(plan).groupBy("endpoint")
    return per_endpoint.agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("calls"),
        count("error").alias("failed"),
        count_if(col("error") == "timeout").alias("timed_out"),
        F.sum("records").alias("records"),
    )


def load_typed_endpoints(project: Project, run: Run) -> DataFrame:
    """Load the typed endpoints into nested folders and return the API call log."""
    companies = resolve_company_codes(None, project.environments())
    date_range = DateRange(run.today, run.today)
    plan = plan_requests(companies, date_range, project.slicers("typed"))
    return load_typed(project.lake, project.api(), run, plan)


def ingest_feeds(
    project: Project,
    run: Run,
    date_range: DateRange,
    selected_feeds: Collection[str] | None = None,
) -> Load:
    """Re-fetch and append or merge each configured feed, using ``date_range`` for sliced feeds."""
    plan = plan_requests(project.companies(), date_range, project.slicers(*LOAD_KINDS))
    return ingest(
        _create_loader(project, run),
        plan,
        project.feeds(selected_feeds),
        selected_feeds,
    )


def refine(project: Project, run: Run) -> None:
    """Rebuild the Silver layer from Bronze."""
    lake, tables = project.lake, project.tables
    for entity in project.entities:
        entities.refine(lake, run, entity, tables)
    invoices.refine_invoice_lines(lake, run, tables["bronze_invoices"])
    snapshots = tables["bronze_customers"]
    phases = tables["opportunity_phases"]
    derived_tables = {
        customers.HISTORY_ENTITY: customers.build_customer_history(snapshots),
        "clientes_consolidados": customers.consolidate_by_tax_id(snapshots),
        "clientes_semelhantes": matching.propose_matches(snapshots),
        leads.PHASES_ENTITY: leads.deduplicate_and_order_phases(phases),
        "leads_agrupados": leads.cluster_leads_by_identity(phases),
    }
    _publish_all(project, run, "silver", derived_tables)


def refresh(project: Project, run: Run) -> DataFrame:
    """Merge newly loaded rows into the Silver entities and invoice lines, and report on keys."""
    report = refresh_silver(
        project.lake, run, project.entities, project.tables.loaded_since
    )
    refresh_invoice_lines(project.lake, run, project.tables.loaded_since)
    return report


def conform(project: Project, run: Run) -> DataFrame:
    """Merge archived master data snapshots into their dimensions and return member counts."""
    members = conform_dimensions(
        project.lake, run, project.archive.replies(), project.dimensions
    )
    return members.groupBy("dimension", "in_source").count()


def publish_metrics(project: Project, run: Run) -> DataFrame:
    """Rebuild the Gold layer and return its test results."""
    return publish_gold(project.lake, run, project.tables, project.products)


def predict(project: Project, run: Run) -> None:
    """Publish late-payment risk scores, lead conversion scores and the revenue forecast."""
    tables, today = project.tables, run.today
    titles = entities.TITLES.conform(tables["bronze_titles"])
    score_late_payments = partial(
        late_payment_scores, titles, today, today + PREDICTION_SPAN
    )
    score_leads = partial(
        lead_conversion_scores,
        tables["opportunity_phases"],
        run.clock - PREDICTION_SPAN,
    )
    conformed_invoices = entities.INVOICES.conform(tables["bronze_invoices"])
    build_forecast = partial(forecast_revenue, conformed_invoices, today, FORECAST_DAYS)
    # Drop the label columns returned with the predictions, since the outcomes are not yet known.
    builders = {
        "gold_late_payment_risk": lambda: score_late_payments().drop("is_late"),
        "gold_lead_chances": lambda: score_leads()
        .filter(col("won").isNull())
        .drop("won"),
        "gold_revenue_forecast": lambda: build_forecast().drop("actual"),
    }
    descriptors = [*GOLD_PRODUCTS.values(), *project.products]
    publish_products(project.lake, run, descriptors, builders, tables)


def check(project: Project, run: Run) -> DataFrame:
    """Run data quality checks, write findings to the forge layer and return the failed checks."""
    lake, tables = project.lake, project.tables
    columns.check_required(lake, run, tables)
    for table_name, expected_schema in project.declared_schemas.items():
        columns.check_schema(lake, run, table_name, tables[table_name], expected_schema)
    rules.check_signs(lake, run, tables)
    feeds = [tables[name] for name in rules.COMPANY_FEEDS]
    balances = entities.BALANCES.conform(tables["bronze_balances"])
    findings = {
        "chaves_repetidas": rules.check_unique(tables),
        "frescor": rules.check_feed_freshness(feeds, run.clock),
        "codigos_ausentes": rules.find_missing_references(tables),
        "saldos_inconsistentes": rules.find_invalid_balances(balances),
        "faturas_inconsistentes": rules.find_unbalanced_invoices(
            tables["bronze_invoices"]
        ),
    }
    _publish_all(project, run, "forge", findings)
    results = lake.table("forge", QUALITY_LOG_ENTITY).read()
    return results.filter((col("run_id") == run.id) & ~col("passed"))


def monitor(project: Project, run: Run) -> None:
    """Rebuild the forge-layer reports on jobs, the checkpoint ledger and archived API responses."""
    ledger_entries = project.lake.ledger().entries()
    job_log = project.lake.table("forge", JOB_LOG_ENTITY)
    reports = {
        "contagens": count_bronze_rows(project.tables[name] for name in BRONZE_SOURCES),
        "lacunas": find_coverage_gaps(ledger_entries, run.today),
    }
    if job_log.exists():
        reports["saude_jobs"] = job_runs.summarize_jobs(job_log.read())
        reports["volumes"] = job_runs.detect_volume_anomalies(job_log.read())
    if project.archive.exists():
        responses = project.archive.replies()
        reports["retencao"] = retention_report(project.archive.payloads(), run.today)
        reports["conciliacao_checkpoints"] = reconcile_with_replies(
            ledger_entries, responses
        )
        reports["latencias"] = api_replies.compute_weekly_latency(responses)
        reports["mudancas_campos"] = api_replies.detect_schema_drift(responses)
        reports["registros_tardios"] = api_replies.find_late_arriving_changes(responses)
    _publish_all(project, run, "forge", reports)


def compact_mirrors(project: Project) -> dict[str, int]:
    """Compact the batches appended by merges and streams, and return the row count per table."""
    lake = project.lake
    stores = [
        get_customer_mirror(lake).mirror,
        get_statement_mirror(lake).mirror,
        EndpointErrors(lake).mirror,
        Outages(lake).mirror,
        TaskStatus(lake),
        sales_store(lake).index,
        lines_store(lake).index,
        *(silver_store(lake, entity).index for entity in project.entities),
        *(feed.store(lake).index for feed in project.feeds()),
    ]
    sales_totals = [
        SalesTotals.in_lake(lake, monthly=monthly) for monthly in (False, True)
    ]
    targets = [(store.table, store) for store in stores] + [
        (totals.versions, totals) for totals in sales_totals
    ]
    return {table.name: store.compact() for table, store in targets if table.exists()}


def drain_stream(project: Project, job_name: str, source_path: str) -> None:
    """Run one of ``STREAM_JOBS`` on Parquet files added to ``source_path`` since its last run."""
    Inbox(project.spark, source_path).drain(STREAM_JOBS[job_name](project.lake))


def _create_loader(project: Project, run: Run) -> ApiLoader:
    return ApiLoader(project.lake, project.api(), run, project.retry, project.rules)


def _publish_all(
    project: Project, run: Run, layer: str, tables: Mapping[str, DataFrame]
) -> None:
    for entity, df in tables.items():
        publish(project.lake, run, layer, entity, df)
