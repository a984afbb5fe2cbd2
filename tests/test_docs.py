"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tallylake.queries.catalog import all_queries

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []


def test_readme_example_runs(spark, export_folder, tmp_path, capsys):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    example = example.replace("/path/to/export", export_folder("sf0.001"))
    exec(example.replace("/path/to/lake", str(tmp_path)), {})
    output = capsys.readouterr().out
    assert "loaded" in output and "2025-06-" in output
