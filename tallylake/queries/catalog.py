"""Discover queries and their reference SQL by name.

The SQL runs on DuckDB, with the exported tables as views. It shares no code with the jobs, so it
validates them independently. A statement may use the relations in ``shared_relations.sql`` and the
macros in ``shorthands.sql``, which are inlined so that it remains a single statement.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent
_MACRO_PATTERN = re.compile(
    r"^CREATE MACRO (\w+)\(arg\) AS\s+(.*?);$", re.MULTILINE | re.DOTALL
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by topic."""
    queries = {}
    for path in sorted(_FOLDER.glob("*/[!_]*.py")):
        module = importlib.import_module(
            f"{__package__}.{path.parent.name}.{path.stem}"
        )
        for name, member in vars(module).items():
            is_defined_in_module = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_defined_in_module and not name.startswith("_"):
                queries[name] = member
    return queries


def all_statements() -> dict[str, str]:
    """Return all SQL statements keyed by file stem.

    A stem matches a query's name if the statement reproduces that query's full result.
    """
    shared_ctes = _read_text(_FOLDER / "shared_relations.sql")
    return {
        path.stem: _expand_macros(f"{shared_ctes}SELECT * FROM (\n{_read_text(path)})")
        for path in sorted(_FOLDER.glob("*/*.sql"))
    }


def _expand_macros(statement: str) -> str:
    for name, body in _MACRO_PATTERN.findall(_read_text(_FOLDER / "shorthands.sql")):
        template = re.sub(r"\barg\b", r"\\1", body.replace("\\", "\\\\"))
        statement = re.sub(rf"\b{name}\(([\w.]+|'[^']*')\)", f"({template})", statement)
    return statement


def _read_text(path: Path) -> str:
    return path.read_text(encoding="utf-8")
