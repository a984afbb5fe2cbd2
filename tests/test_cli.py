"""CLI tests that run the example project against recorded API responses and a database export."""

from __future__ import annotations

import tomllib
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.cli import main
from tallylake.config import ConfigError, Project
from tallylake.jobs.gold.products import GOLD_PRODUCTS
from tallylake.plans.endpoints import FULL_ENDPOINTS, INCREMENTAL_ENDPOINTS
from tallylake.run import Run
from tallylake.sources.folders import ParquetExport
from tests.support.rows import collect_sorted_tuples, values

EXAMPLE = (Path(__file__).parents[1] / "examples" / "project.toml").read_text(
    encoding="utf-8"
)


@pytest.fixture
def project_file(spark, tmp_path, export_folder):
    folder = export_folder("sf0.001")
    environment = (
        ParquetExport(spark, folder)["api_replies"].agg(F.min("environment")).first()[0]
    )
    replacements = {
        "s3a://example-bucket/finance": str(tmp_path / "lake"),
        'namespace = ""': f'namespace = "cli_{uuid.uuid4().hex[:8]}_"',
        "metastore = true": "metastore = false",
        '"spark.checkpoint.dir"': '# "spark.checkpoint.dir"',
        '# replay = "s3a://example-bucket/recorded': f'replay = "{folder}',
        '# export = "s3a://example-bucket/exported': f'export = "{folder}',
        "environments.production": f"environments.{environment}",
    }
    config_text = EXAMPLE
    for old, new in replacements.items():
        assert old in config_text
        config_text = config_text.replace(old, new)
    (tmp_path / "project.toml").write_text(config_text, encoding="utf-8")
    return str(tmp_path / "project.toml")


def test_pipeline_runs_end_to_end(spark, project_file, export_folder, tmp_path, capsys):
    def run_cli(*args):
        exit_code = main(
            ["--config", project_file, "--clock", "2025-06-30T23:00", *args]
        )
        return exit_code, capsys.readouterr().out

    project = Project.from_file(project_file)
    export = ParquetExport(spark, export_folder("sf0.001"))
    assert run_cli("setup") == (0, "")
    single_endpoint_output = run_cli("load-full", "--endpoint", "filiais")[1]
    assert (
        "filiais: " in single_endpoint_output
        and "clientes: " not in single_endpoint_output
    )
    assert "clientes: " in run_cli("load-full")[1]
    assert (
        "preview_rank"
        in run_cli("load-incremental", "--days-back", "3", "--dry-run")[1]
    )
    assert project.lake.ledger().entries().isEmpty()
    exit_code, output = run_cli(
        "load-incremental", "--start", "01/06/2025", "--end", "30/06/2025"
    )
    assert exit_code == 1 and "faturas: " in output
    assert "total: 0 rows" in run_cli("load-incremental", "--days-back", "29")[1]
    assert "total: 0 rows" not in run_cli("load-incremental", "--refresh")[1]
    assert "brz_t_fin_lancamentos" in run_cli("load-typed")[1]
    assert "opportunity_phases: loaded" in run_cli("snapshot")[1]

    project.archive.add(export["api_replies"].filter("endpoint = 'saldos'"), Run())
    rebuild_result = run_cli("rebuild", "saldos")
    assert (
        "saldos: " in rebuild_result[1]
        and run_cli("compact", "saldos") == rebuild_result
    )
    assert [
        run_cli(step)[0] for step in ("refine", "publish", "predict", "monitor")
    ] == [0] * 4
    assert "violations" in run_cli("check")[1]
    export["job_log"].write.parquet(str(tmp_path / "inbox"))
    assert run_cli("stream", "tasks", str(tmp_path / "inbox"))[0] == 0
    assert "clientes_espelho: " in run_cli("compact-mirrors")[1]

    def read_table(layer, entity):
        return project.lake.table(layer, entity).read()

    sales_count = (
        read_table("gold", "kpi_vendas").agg(F.sum("quantidade_vendas")).first()[0]
    )
    assert sales_count == read_table("silver", "faturas").count() > 0
    assert (
        read_table("bronze", "clientes_espelho").count()
        == read_table("silver", "clientes").count()
    )
    for layer, entity in [
        ("silver", "pedidos"),
        ("gold", "funil"),
        ("gold", "chance_conversao"),
        ("gold", "previsao_receita"),
        ("forge", "eventos_tarefa"),
    ]:
        assert not read_table(layer, entity).isEmpty()
    assert set(values(read_table("forge", "saude_jobs"), "failed_runs")) == {0}
    quality_df = read_table("forge", "qualidade").filter(
        col("table_name").startswith("gld_")
    )
    executed_checks = set(collect_sorted_tuples(quality_df, "table_name", "test"))
    for entity in GOLD_PRODUCTS:
        assert {
            (f"gld_fin_{entity}", test)
            for test in ("schema", "not_null", "unique", "freshness")
        } <= executed_checks
    failed_checks_df = quality_df.filter(
        ~col("passed") & col("test").isin("schema", "not_null", "unique")
    )
    # Products with nullable columns have a second not-null check on just the required columns.
    allowed_failures = {
        (f"gld_fin_{entity}", "not_null", "")
        for entity, product in GOLD_PRODUCTS.items()
        if any(test.kind == "not_null" and test.columns for test in product.tests)
    }
    assert (
        set(collect_sorted_tuples(failed_checks_df, "table_name", "test", "subject"))
        <= allowed_failures
    )


def test_rehearse_reports_each_endpoint_without_writing(
    project_file, export_folder, tmp_path, capsys, monkeypatch
):
    for account in (
        Project.from_file(project_file).settings["api"]["environments"].values()
    ):
        for env_var in (
            account["password_env"],
            *account.get("headers_env", {}).values(),
        ):
            monkeypatch.setenv(env_var, "made-up-for-the-test")
    responses_path = f"{export_folder('sf0.001')}/api_replies.parquet"
    args = [
        "--clock",
        "2025-06-30T23:00",
        "rehearse",
        responses_path,
        "--days-back",
        "3",
    ]
    assert main(["--config", project_file, *args]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|endpoint|requests|calls|failed|timed_out|records|" in output
    assert "|pedidos|4|" in output and "|clientes|1|" in output
    assert not (tmp_path / "lake").exists()


def test_ingest_refresh_and_migration_commands(
    spark, project_file, export_folder, capsys
):
    def run_cli(*args):
        main(["--config", project_file, "--clock", "2025-06-30T23:00", *args])
        return capsys.readouterr().out

    project = Project.from_file(project_file)
    responses_path = f"{export_folder('sf0.001')}/api_replies.parquet"
    assert "faturas: " in run_cli("ingest", "--endpoint", "faturas")
    assert "filiais: " in run_cli(
        "load-full", "--endpoint", "filiais", "--endpoint", "clientes"
    )
    assert run_cli("update-schemas") == "brz_t_fin_filiais: update 1 applied\n"
    assert run_cli("update-schemas") == "brz_t_fin_filiais: update 1 skipped\n"
    assert "bronze_customers" in run_cli("refresh")
    customer_ids_df = (
        project.tables["bronze_customers"].select("id").dropna().distinct()
    )
    assert (
        project.lake.table("silver", "clientes").read().count()
        == customer_ids_df.count()
        > 0
    )
    legacy_table = project.lake.table("bronze", "clientes").qualified_name
    assert "unreadable" in run_cli(
        "migrate-legacy", legacy_table, "nova", "--key", "id", "--nested", "nome"
    )
    project.archive.add(
        spark.read.parquet(responses_path).filter("endpoint = 'plano_contas'"), Run()
    )
    assert "plano_contas" in run_cli("conform")
    assert "SUCCESS" in run_cli("load-replies", responses_path)


def test_endpoint_supports_custom_target_table(project_file, capsys):
    path = Path(project_file)
    path.write_text(path.read_text("utf-8").replace("# targets", "targets"), "utf-8")
    main(["--config", project_file, "load-full", "--endpoint", "clientes"])
    main(["--config", project_file, "load-typed"])
    assert "brz_t_fin_journal" in capsys.readouterr().out
    project = Project.from_file(project_file)
    catalog = project.spark.catalog
    bronze_db = project.lake.database("bronze")
    assert not catalog.tableExists(f"{bronze_db}.brz_t_fin_clientes")
    stored_df = project.spark.table(f"{bronze_db}.brz_t_fin_customers")
    assert project.tables["bronze_customers"].count() == stored_df.count() > 0


def test_example_configures_live_api_and_jdbc_database(spark, monkeypatch):
    project = Project(
        spark, tomllib.loads(EXAMPLE.replace("# headers_env", "headers_env"))
    )
    assert project.slicers("full") == FULL_ENDPOINTS
    assert project.slicers("incremental") == INCREMENTAL_ENDPOINTS
    # The token and both passwords are dummy values.
    monkeypatch.setenv("ERP_BEARER_TOKEN", "Bearer zero")
    with pytest.raises(ConfigError, match="ERP_PASSWORD is not set"):
        project.api()
    monkeypatch.setenv("ERP_PASSWORD", "one")
    monkeypatch.setenv("BILLING_DB_PASSWORD", "two")
    account = project.api().accounts["production"]
    assert (account.password, account.headers) == (
        "one",
        {"Authorization": "Bearer zero"},
    )
    assert project.api().routes["faturas"].timeout == 300
    assert project.database_loader().database.properties == {
        "user": "lakehouse",
        "password": "two",
    }


def test_invalid_config_raises_descriptive_errors(spark):
    with pytest.raises(ConfigError, match=r"\[lakehouse\] lacks root"):
        Project(spark, {}).tables
    with pytest.raises(ConfigError, match="target faturas is already taken"):
        Project(
            spark, {"lakehouse": {"root": "lake", "targets": {"pedidos": "faturas"}}}
        ).lake
    with pytest.raises(ConfigError, match="clientes cannot be loaded as 'weekly'"):
        Project(
            spark, {"api": {"endpoints": {"clientes": {"load": "weekly"}}}}
        ).slicers("full")
