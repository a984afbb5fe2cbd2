"""Load the project configuration, which defines the lakehouse location and its data sources.

``examples/project.toml`` shows every setting. Secrets are not stored in the file; it references
them by environment variable name.
"""

from __future__ import annotations

import math
import os
import tomllib
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.gold.products import GOLD_PRODUCTS
from tallylake.jobs.ingestion.database_load import DatabaseLoader, SnapshotTableConfig
from tallylake.jobs.ingestion.feeds import Feed
from tallylake.jobs.ingestion.sources import LakeTables
from tallylake.jobs.migrations.schema_updates import Update
from tallylake.jobs.quality.products import DataProduct, Expectation
from tallylake.jobs.silver.dimensions import STANDARD_DIMENSIONS, Dimension
from tallylake.jobs.silver.entities import STANDARD_ENTITIES, Entity
from tallylake.operators.unwrapping import UnwrapRule, first_list_rule
from tallylake.plans.endpoints import (
    FALLBACK_COMPANIES,
    FULL_ENDPOINTS,
    INCREMENTAL_ENDPOINTS,
)
from tallylake.plans.requests import resolve_company_codes
from tallylake.plans.slicing import Slicer, PeriodSlicer, make_iso_week_slicer
from tallylake.session import build_session, create_local_dataframe
from tallylake.sources.api import Api, RecordedApi, RetryPolicy
from tallylake.sources.database import ExportedDatabase, JdbcDatabase
from tallylake.sources.folders import ParquetExport
from tallylake.sources.http_client import MAX_TASKS, Account, Route
from tallylake.sources.live_api import LiveApi, DryRunApi
from tallylake.storage.archive import PayloadArchive
from tallylake.storage.lakehouse import LEDGER_ENTITY, Lakehouse

LOAD_KINDS = ("full", "incremental", "weekly", "typed")


class ConfigError(ValueError):
    """Raised when the project configuration is incomplete or inconsistent."""


@dataclass(frozen=True)
class Project:
    """Project configuration that lazily builds the objects used by jobs."""

    spark: SparkSession
    settings: Mapping[str, Any]

    @classmethod
    def from_file(cls, path: str | Path) -> Project:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        metastore = settings.get("lakehouse", {}).get("metastore", True)
        return cls(build_session(settings.get("spark"), metastore=metastore), settings)

    def with_endpoints(self, names: Collection[str]) -> Project:
        """Return a copy of the project restricted to the given endpoints."""
        api = self._section("api", "endpoints")
        if unknown := sorted(set(names) - set(api["endpoints"])):
            raise ConfigError(f"The project has no endpoint {', '.join(unknown)}")
        endpoints = {name: api["endpoints"][name] for name in names}
        return replace(
            self, settings={**self.settings, "api": {**api, "endpoints": endpoints}}
        )

    @cached_property
    def lake(self) -> Lakehouse:
        section = self._section("lakehouse", "root")
        options = _select_keys(section, "namespace", "format", "targets")
        lake = Lakehouse(self.spark, section["root"], **options)
        endpoints = self._section("api").get("endpoints", {})
        names = {
            LEDGER_ENTITY,
            *FULL_ENDPOINTS,
            *INCREMENTAL_ENDPOINTS,
            *endpoints,
            *lake.targets,
        }
        target_counts = Counter(
            map(lake.target, [*names, *(feed.target for feed in self.feeds())])
        )
        if duplicates := sorted(
            target for target, count in target_counts.items() if count > 1
        ):
            raise ConfigError(f"The target {', '.join(duplicates)} is already taken")
        return lake

    @property
    def archive(self) -> PayloadArchive:
        return PayloadArchive(self.spark, self.lake.files("payloads"))

    @property
    def tables(self) -> LakeTables:
        """The ingested tables that downstream layers read from."""
        if "database" not in self.settings:
            return LakeTables(self.lake)
        get_folder = self.database_loader(connect=False).folder
        targets = [table_config.target_table for table_config in self.recordsets]
        return LakeTables(self.lake, {table: get_folder(table) for table in targets})

    @property
    def entities(self) -> list[Entity]:
        """Standard and custom Silver entities. Custom ones override standard ones by target."""
        custom = [Entity(**entry) for entry in self.settings.get("silver", [])]
        return list(
            {entity.target: entity for entity in [*STANDARD_ENTITIES, *custom]}.values()
        )

    @property
    def dimensions(self) -> list[Dimension]:
        """Standard and custom dimensions. Custom ones override standard ones by endpoint."""
        custom = [Dimension(**entry) for entry in self.settings.get("dimensions", [])]
        return list(
            {dim.endpoint: dim for dim in [*STANDARD_DIMENSIONS, *custom]}.values()
        )

    @property
    def products(self) -> list[DataProduct]:
        """The project's newer versions of standard data products, with its overrides applied."""
        defaults = {product.name: product for product in GOLD_PRODUCTS.values()}
        products = []
        for name, entry in self._section("products").items():
            if (
                name not in defaults
                or entry.get("version", 0) <= defaults[name].version
            ):
                raise ConfigError(
                    f"[products.{name}] needs a known product and a higher version"
                )
            overrides = _select_keys(entry, "version", "owner", "freshness_hours")
            if "tests" in entry:
                tests = [
                    (test["kind"], tuple(test.get("columns", ())))
                    for test in entry["tests"]
                ]
                overrides["tests"] = tuple(Expectation(*test) for test in tests)
            products.append(replace(defaults[name], **overrides))
        return products

    def feeds(self, required: Collection[str] | None = None) -> list[Feed]:
        """Return all configured feeds, validating that each ``required`` endpoint has one."""
        feeds = [Feed(**entry) for entry in self.settings.get("feeds", [])]
        if unknown := sorted(set(required or ()) - {feed.endpoint for feed in feeds}):
            raise ConfigError(f"The project has no feed {', '.join(unknown)}")
        return feeds

    @property
    def schema_updates(self) -> dict[tuple[str, str], list[Update]]:
        """Versioned schema migrations, keyed by ``(layer, entity)``."""
        return {
            (layer, entity): [Update(**entry) for entry in entries]
            for layer, entities in self._section("updates").items()
            for entity, entries in entities.items()
        }

    @property
    def rules(self) -> dict[str, UnwrapRule]:
        """Unwrap rules for the endpoints that configure record paths in ``records_at``."""
        return {
            name: first_list_rule(*entry["records_at"])
            for name, entry in self._section("api").get("endpoints", {}).items()
            if "records_at" in entry
        }

    @property
    def declared_schemas(self) -> Mapping[str, Mapping[str, str]]:
        """The types that each table's string columns should be castable to."""
        return self.settings.get("schemas", {})

    @property
    def retry(self) -> RetryPolicy:
        return RetryPolicy(**self._section("api").get("retry", {}))

    def api(self) -> Api:
        """Build the live API client, or a replay client if ``replay`` names a Parquet folder."""
        section = self._section("api", "environments", "endpoints")
        if "replay" in section:
            return RecordedApi(self.spark.read.parquet(section["replay"]))
        rate_limits = _select_keys(section, "concurrency", "calls_per_second")
        return LiveApi(
            *self._accounts_and_routes(), archive=self.archive, **rate_limits
        )

    def rehearsal(self, responses_df: DataFrame) -> Api:
        """Build a dry-run client that uses the live accounts and routes on recorded responses.

        The client neither sleeps nor archives responses.
        """
        return DryRunApi(
            *self._accounts_and_routes(),
            concurrency=min(self.spark.sparkContext.defaultParallelism, MAX_TASKS),
            calls_per_second=math.inf,
            sleep=lambda seconds: None,
            recorded=responses_df,
        )

    def environments(self) -> DataFrame:
        names = self._section("api", "environments")["environments"]
        return create_local_dataframe(
            self.spark, [[name] for name in names], "environment string"
        )

    def companies(self) -> DataFrame:
        """Return company codes for the configured environments, from Bronze or the fallback."""
        environments_df = self.environments()
        companies_df = self.tables["bronze_companies"].join(
            environments_df, "environment", "left_semi"
        )
        fallback = self._section("api").get("fallback_companies", FALLBACK_COMPANIES)
        return resolve_company_codes(companies_df, environments_df, fallback)

    def slicers(self, *load_kinds: str) -> dict[str, Slicer]:
        """Return a slicer for each endpoint whose ``load`` setting is in ``load_kinds``."""
        slicers = {}
        for name, entry in self._section("api", "endpoints")["endpoints"].items():
            kind = entry.get(
                "load", "incremental" if name in INCREMENTAL_ENDPOINTS else "full"
            )
            is_incremental = kind in ("incremental", "weekly")
            if kind not in LOAD_KINDS or (
                is_incremental and name not in INCREMENTAL_ENDPOINTS
            ):
                raise ConfigError(f"The endpoint {name} cannot be loaded as {kind!r}")
            if kind in load_kinds and is_incremental:
                slicer = INCREMENTAL_ENDPOINTS[name]
                slicers[name] = (
                    make_iso_week_slicer(slicer) if kind == "weekly" else slicer
                )
            elif kind in load_kinds:
                slicers[name] = PeriodSlicer(parameters=entry.get("parameters", {}))
        if not slicers:
            raise ConfigError(f"No endpoint is loaded as {' or '.join(load_kinds)}")
        return slicers

    @property
    def recordsets(self) -> list[SnapshotTableConfig]:
        entries = self._section("database", "recordsets")["recordsets"]
        return [SnapshotTableConfig.from_config(entry) for entry in entries]

    def database_loader(self, *, connect: bool = True) -> DatabaseLoader:
        """Build a loader for the Parquet ``export`` if set, otherwise for the JDBC ``url``."""
        section = self._section("database", "domain", "source_system")
        if "export" in section:
            database = ExportedDatabase(ParquetExport(self.spark, section["export"]))
        else:
            properties = dict(self._section("database", "url").get("properties", {}))
            if connect and "password_env" in section:
                properties["password"] = _read_secret(section["password_env"])
            database = JdbcDatabase(self.spark, section["url"], properties)
        base_path = self.lake.location("bronze")
        return DatabaseLoader(
            database, base_path, section["domain"], section["source_system"]
        )

    def _accounts_and_routes(self) -> tuple[dict[str, Account], dict[str, Route]]:
        section = self._section("api", "environments", "endpoints")
        accounts = {
            name: _build_account(entry)
            for name, entry in section["environments"].items()
        }
        routes = {
            name: Route(**_select_keys(entry, "path", "method", "timeout"))
            for name, entry in section["endpoints"].items()
        }
        return accounts, routes

    def _section(self, name: str, *required_keys: str) -> Mapping[str, Any]:
        section = self.settings.get(name, {})
        if missing := [key for key in required_keys if key not in section]:
            raise ConfigError(f"[{name}] lacks {', '.join(missing)}")
        return section


def _build_account(entry: Mapping[str, Any]) -> Account:
    headers = {
        name: _read_secret(env_var)
        for name, env_var in entry.get("headers_env", {}).items()
    }
    return Account(
        entry["base_url"],
        entry["username"],
        _read_secret(entry["password_env"]),
        headers,
    )


def _select_keys(section: Mapping[str, Any], *keys: str) -> dict[str, Any]:
    return {key: section[key] for key in keys if key in section}


def _read_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise ConfigError(f"The environment variable {env_var} is not set")
    return os.environ[env_var]
