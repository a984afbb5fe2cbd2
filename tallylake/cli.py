"""Command-line interface. See ``python -m tallylake --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tallylake import workflows
from tallylake.config import ConfigError, Project
from tallylake.functions.names import quoted
from tallylake.jobs.ingestion.api_load import Load
from tallylake.jobs.ingestion.bronze import LOAD_DATE, compact, rebuild_from_archive
from tallylake.jobs.ingestion.typed_replies import load_typed_responses
from tallylake.jobs.migrations.legacy_bronze import STATE_SUFFIX, migrate_legacy_table
from tallylake.jobs.migrations.schema_updates import apply_updates
from tallylake.operators.unwrapping import per_endpoint_rule
from tallylake.plans.endpoints import VALUE_FIELDS
from tallylake.plans.periods import DEFAULT_DAYS_BACK, DateRange
from tallylake.queries.catalog import all_queries
from tallylake.run import Run
from tallylake.session import build_session

MAX_DISPLAY_ROWS = 50

# The command completed, but some requests or tests failed.
EXIT_WITH_FINDINGS = 1

CommandHandler = Callable[[Project, Run, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("tallylake").setLevel(logging.INFO)
    if options.command == "query":
        return _query(options)
    if options.config is None:
        parser.error(f"{options.command} needs --config")
    run_kwargs = {"id": options.run_id, "clock": options.clock}
    run = Run(**{name: value for name, value in run_kwargs.items() if value})
    try:
        project = Project.from_file(options.config)
        if "endpoint" in options and isinstance(options.endpoint, list):
            project = project.with_endpoints(options.endpoint)
        return options.step(project, run, options) or 0
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallylake", description="Load and refine a lakehouse."
    )
    parser.add_argument("--config", help="the project's TOML file")
    parser.add_argument(
        "--run-id", help="the id to log and stamp, such as the scheduler's"
    )
    parser.add_argument(
        "--clock",
        type=_parse_timestamp,
        help="run as of this ISO time, by default in UTC",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: CommandHandler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(step=handler)
        return subparser

    add_command("setup", _setup)
    full = add_command("load-full", _load_full)
    incremental = add_command("load-incremental", _load_incremental)
    incremental.add_argument("--days-back", type=int, default=DEFAULT_DAYS_BACK)
    incremental.add_argument(
        "--start", help="dd/MM/yyyy; counts only together with --end"
    )
    incremental.add_argument("--end", help="dd/MM/yyyy")
    mode = incremental.add_mutually_exclusive_group()
    mode.add_argument(
        "--refresh", action="store_true", help="also refetch slices closed too early"
    )
    mode.add_argument(
        "--dry-run", action="store_true", help="show first records and save none"
    )
    for load_parser in (full, incremental, add_command("load-typed", _load_typed)):
        load_parser.add_argument(
            "--endpoint", action="append", help="load only this one; may be repeated"
        )
    ingest = add_command("ingest", _ingest)
    ingest.add_argument("--days-back", type=int, default=DEFAULT_DAYS_BACK)
    ingest.add_argument(
        "--endpoint", action="append", help="only this one; may be repeated"
    )
    rehearse = add_command("rehearse", _dry_run)
    rehearse.add_argument("folder", help="Parquet files of replies")
    rehearse.add_argument("--days-back", type=int, default=DEFAULT_DAYS_BACK)
    add_command("load-replies", _load_responses).add_argument(
        "folder", help="Parquet files of replies"
    )
    add_command("snapshot", _snapshot)
    legacy = add_command("migrate-legacy", _migrate_legacy)
    legacy.add_argument("table", help="the old table's name in the catalog")
    legacy.add_argument("target", help="the Bronze entity to write")
    legacy.add_argument(
        "--key", action="append", default=[], help="a column that never changes"
    )
    legacy.add_argument(
        "--nested", action="append", default=[], help="a column to turn into JSON"
    )
    add_command("update-schemas", _update_schemas)
    add_command("rebuild", _rebuild).add_argument("endpoint")
    add_command("compact", _compact).add_argument("endpoint")
    add_command("compact-mirrors", _compact_mirrors)
    add_command("refine", _rebuild_silver)
    add_command("refresh", _refresh_silver)
    add_command("conform", _conform_dimensions)
    add_command("publish", _publish)
    add_command("predict", _predict)
    add_command("check", _check)
    add_command("monitor", _monitor)
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=workflows.STREAM_JOBS)
    stream.add_argument("folder", help="where the stream's Parquet files are delivered")

    query = subparsers.add_parser(
        "query", help="Run a ready-made query, or list them all."
    )
    query.add_argument("name", nargs="?", choices=all_queries(), metavar="name")
    query.add_argument(
        "data_dir", nargs="?", default=".", help="the folder of exported tables"
    )
    query.add_argument("--output", help="write the result to this new Parquet folder")
    return parser


def _setup(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Create the lakehouse layers and the ledger table if they do not exist."""
    project.lake.setup()


def _load_full(project: Project, run: Run, options: argparse.Namespace) -> int:
    """Append a snapshot of every full-load endpoint to Bronze."""
    return _summarize_load(workflows.load_full(project, run))


def _load_incremental(
    project: Project, run: Run, options: argparse.Namespace
) -> int | None:
    """Load the pending slices of the incremental endpoints."""
    date_range = DateRange.resolve(
        run.today, options.days_back, options.start, options.end
    )
    if options.dry_run:
        return workflows.dry_run(project, run, date_range).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    return _summarize_load(
        workflows.load_incremental(project, run, date_range, refresh=options.refresh)
    )


def _load_typed(project: Project, run: Run, options: argparse.Namespace) -> int:
    """Load the typed endpoints into nested Bronze folders."""
    log_df = workflows.load_typed_endpoints(project, run)
    log_df.select("environment", "table_name", "status", "row_count").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return (
        0 if log_df.filter(col("status") == "ERROR").isEmpty() else EXIT_WITH_FINDINGS
    )


def _ingest(project: Project, run: Run, options: argparse.Namespace) -> int:
    """Fetch the configured feeds and append or merge each into its target table."""
    date_range = DateRange.resolve(run.today, options.days_back)
    return _summarize_load(
        workflows.ingest_feeds(project, run, date_range, options.endpoint)
    )


def _dry_run(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Test the configured routes, timeouts and retries on recorded responses without writing."""
    date_range = DateRange.resolve(run.today, options.days_back)
    report_df = workflows.rehearse(
        project, run, date_range, project.spark.read.parquet(options.folder)
    )
    report_df.orderBy("endpoint").show(MAX_DISPLAY_ROWS, truncate=False)


def _load_responses(project: Project, run: Run, options: argparse.Namespace) -> int:
    """Load a folder of responses into typed tables, rejecting those with non-numeric amounts."""
    responses_df = project.spark.read.parquet(options.folder)
    log_df = load_typed_responses(project.lake, run, responses_df, VALUE_FIELDS)
    log_df.groupBy("endpoint", "status", "cause").count().show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if log_df.dropna(subset="cause").isEmpty() else EXIT_WITH_FINDINGS


def _migrate_legacy(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Migrate a legacy table to Bronze, converting stringified Python values to nulls and JSON."""
    legacy_df = project.spark.table(options.table)
    nested_columns = options.nested
    migrated_df = migrate_legacy_table(
        project.lake,
        run,
        legacy_df,
        options.target,
        keys=options.key,
        nested=nested_columns,
    )
    migrated_df.groupBy(
        *(quoted(name + STATE_SUFFIX) for name in nested_columns)
    ).count().show(MAX_DISPLAY_ROWS)


def _update_schemas(project: Project, run: Run, options: argparse.Namespace) -> int:
    """Apply pending versioned schema migrations."""
    exit_code = 0
    for table_key, updates in project.schema_updates.items():
        table = project.lake.table(*table_key)
        for result in apply_updates(project.lake, run, table, updates):
            print(f"{table.name}: update {result.version} {result.status}")
            exit_code = EXIT_WITH_FINDINGS if result.bad_values else exit_code
    return exit_code


def _snapshot(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Overwrite the Bronze snapshots of the source database tables."""
    for result in project.database_loader().load(project.recordsets, run):
        print(f"{result.table}: {result.status}, {result.rows} rows")


def _rebuild(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Rebuild an endpoint's Bronze table from the archived responses."""
    responses_df = project.archive.replies()
    rule = per_endpoint_rule(project.rules)
    row_count = rebuild_from_archive(
        project.lake, run, responses_df, options.endpoint, rule
    )
    print(f"{options.endpoint}: {row_count} rows")


def _compact(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Compact an endpoint's Bronze table and remove exact duplicates."""
    table = project.lake.table("bronze", options.endpoint)
    print(f"{options.endpoint}: {compact(table.read(), table, [LOAD_DATE])} rows")


def _compact_mirrors(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Compact the batches that merge and streaming jobs have appended to their tables."""
    for table, row_count in workflows.compact_mirrors(project).items():
        print(f"{table}: {row_count} rows")


def _rebuild_silver(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Rebuild the Silver layer."""
    workflows.refine(project, run)


def _refresh_silver(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Merge newly loaded rows into the Silver entities."""
    workflows.refresh(project, run).show(MAX_DISPLAY_ROWS, truncate=False)


def _conform_dimensions(
    project: Project, run: Run, options: argparse.Namespace
) -> None:
    """Merge the archived snapshots of master data into the Silver dimensions."""
    workflows.conform(project, run).show(MAX_DISPLAY_ROWS, truncate=False)


def _publish(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Rebuild the Gold layer and show failed data product tests."""
    failed_df = workflows.publish_metrics(project, run).filter(~col("passed"))
    failed_df.drop("table_name", "passed").show(MAX_DISPLAY_ROWS, truncate=False)


def _predict(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Publish predictions for late payments, lead conversion and revenue."""
    workflows.predict(project, run)


def _check(project: Project, run: Run, options: argparse.Namespace) -> int:
    """Run the data quality tests and show the failures."""
    failed_df = workflows.check(project, run)
    failed_df.drop("run_id", "checked_at", "passed").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if failed_df.isEmpty() else EXIT_WITH_FINDINGS


def _monitor(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Rebuild the monitoring reports for jobs, checkpoints and API responses."""
    workflows.monitor(project, run)


def _stream(project: Project, run: Run, options: argparse.Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    workflows.drain_stream(project, options.name, options.folder)


def _query(options: argparse.Namespace) -> int:
    queries = all_queries()
    if options.name is None:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    result_df = queries[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _summarize_load(load: Load) -> int:
    for endpoint, batch in load.landing.batches.items():
        row_count = load.rows.get(endpoint, 0)
        print(
            f"{endpoint}: {row_count} rows, {batch.answers} answered, {batch.failures} failed"
        )
    print(f"total: {sum(load.rows.values())} rows, {load.failures} failed requests")
    return EXIT_WITH_FINDINGS if load.failures else 0


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
