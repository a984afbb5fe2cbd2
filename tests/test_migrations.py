"""Tests for legacy table and schema migrations, on valid and malformed synthetic data."""

from __future__ import annotations

import ast
import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.functions.python_literals import literal_to_json
from tallylake.jobs.migrations.legacy_bronze import (
    migrate_legacy_table,
    migrate_legacy_rows,
)
from tallylake.jobs.migrations.schema_updates import (
    CHANGELOG_ENTITY,
    REJECTED_ROWS_ENTITY,
    Update,
    apply_updates,
    schema_version,
)
from tallylake.queries.storage.migrations import legacy_bronze_migration
from tallylake.session import create_local_dataframe
from tallylake.storage.logs import JOB_LOG_ENTITY
from tests.support.rows import at, collect_sorted_tuples

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text(),
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
)


@given(st.lists(VALUES, max_size=4), st.sampled_from([repr, ascii]), st.integers(1, 50))
def test_converts_python_repr_to_json_and_rejects_truncated_input(
    value, serialize, chars_to_drop
):
    text = serialize(value)
    assert literal_to_json(text) == json.dumps(
        value, ensure_ascii=False, separators=(",", ":")
    )
    assert literal_to_json(text[:-chars_to_drop]) is None


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
@given(st.lists(st.sampled_from([*'\\\\\\xuUN{}07fa"né\n', "\\'", "{BULLET}", "0000"])))
def test_escape_sequences_match_python_semantics(parts):
    text = f"['{''.join(parts)}']"
    try:
        expected = ast.literal_eval(text)
    except SyntaxError:
        assert literal_to_json(text) is None
    else:
        if "'" not in text[2:-2].replace("\\\\", "").replace("\\'", ""):
            assert json.loads(literal_to_json(text)) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" [ 1.50, -0, 1E+5, ] ", "[1.50,-0,1E+5]"),
        ("{'z': None, \"it's\": 'None \"x\"', }", '{"z":null,"it\'s":"None \\"x\\""}'),
        (r"['\x1f\t/\xe9\ud800']", r'["\u001f\t/é\ud800"]'),
        ("[" * 50_000 + "]" * 50_000, "[" * 50_000 + "]" * 50_000),
        *(
            (text, None)
            for text in ("", "None", "'a'", "(1,)", "{1}", "{1: 2}", "{'a'}", "{'a':}")
        ),
        *(
            (text, None)
            for text in ("[nan]", "[01]", "[1.]", "[true]", "[,]", "[1 2]", "[b'a']")
        ),
        *(
            (text, None)
            for text in ("[1}", "[]]", "[][]", "[1],", "{'a': 1, \"\\x61\": 2}")
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_converts_only_supported_literals(text, expected):
    assert literal_to_json(text) == expected


def test_migration_preserves_keys_whitespace_and_duplicates_and_can_be_rerun(
    spark, lake, run
):
    cases = [
        (("None", "None", "nan"), ("None", None, None, "missing")),
        (("b", " nan", "  "), ("b", " nan", "  ", "missing")),
        (
            ("c", "NONE", ' {"a": 1, "a": 2}'),
            ("c", "NONE", ' {"a": 1, "a": 2}', "json"),
        ),
        *[(("d", "", "[{'a': None}]"), ("d", "", '[{"a":null}]', "converted"))] * 2,
        (("e", None, "[{'a': 1"), ("e", None, "[{'a': 1", "unreadable")),
        (("f", None, "[NaN]"), ("f", None, "[NaN]", "unreadable")),
    ]
    legacy_df = create_local_dataframe(
        spark, [row for row, _ in cases], "id string, note string, `a.b` string"
    )
    migrated_df = migrate_legacy_table(
        lake, run, legacy_df, "things", keys=["id"], nested=["a.b"]
    )
    assert migrated_df.columns == ["id", "note", "a.b", "a.b_state"]
    assert collect_sorted_tuples(migrated_df) == [row for _, row in cases]
    expected_after_rerun = [
        (*row[:3], row[3].replace("converted", "json")) for _, row in cases
    ]
    assert (
        collect_sorted_tuples(migrate_legacy_rows(migrated_df, ["id"], ["a.b"]))
        == expected_after_rerun
    )
    log_df = lake.table("forge", JOB_LOG_ENTITY).read()
    assert collect_sorted_tuples(log_df, "status", "rows_processed") == [
        ("STARTED", None),
        ("SUCCESS", 7),
    ]


def test_invoice_migration_matches_python_reference(spark, export_folder):
    def build_expected_row(row):
        *other_values, lines = (
            None if text in ("None", "nan") else text for text in row[1:7]
        )
        state = "missing"
        if lines and lines.strip(" "):
            try:
                json.loads(lines)
                state = "json"
            except ValueError:
                try:
                    value, state = ast.literal_eval(lines), "converted"
                    lines = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
                except (SyntaxError, ValueError):
                    state = "unreadable"
        return row[0], *other_values, lines, state, *row[7:]

    folder = export_folder("sf0.01")
    legacy_rows = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/bronze_invoices.parquet")
    )
    migrated_rows = collect_sorted_tuples(legacy_bronze_migration(spark, folder))
    assert sorted(migrated_rows, key=str) == sorted(
        map(build_expected_row, legacy_rows), key=str
    )
    assert "converted" in {row[7] for row in migrated_rows}


UPDATES = [
    Update(1, "add", "unit", "string", value="kg"),
    Update(2, "rename", "n", new_name="weight"),
    Update(3, "retype", "due", "date"),
    Update(4, "retype", "weight", "decimal(3,1)"),
    Update(5, "drop", "id"),
]


def test_schema_updates_apply_once_and_stop_at_lossy_casts(spark, lake, run):
    weights = [Decimal("1.50"), Decimal("1.55"), Decimal(100), None]
    rows = [(n, weight, at("2025-01-02")) for n, weight in enumerate(weights)]
    table = lake.table("bronze", "things")
    table.replace(
        create_local_dataframe(spark, rows, "id int, n decimal(9,2), due timestamp")
    )

    def apply_and_get_statuses():
        return [outcome.status for outcome in apply_updates(lake, run, table, UPDATES)]

    assert apply_and_get_statuses() == ["applied"] * 3 + ["refused", "pending"]
    assert collect_sorted_tuples(table.read()) == [
        (n, w, date(2025, 1, 2), "kg") for n, w in enumerate(weights)
    ]
    rejected_df = lake.table("forge", REJECTED_ROWS_ENTITY).read()
    assert collect_sorted_tuples(rejected_df, "version", "value") == [
        (4, "1.55"),
        (4, "100.00"),
    ]

    table.replace(table.read().filter("id = 0"))
    assert apply_and_get_statuses() == ["skipped"] * 3 + ["applied"] * 2
    assert collect_sorted_tuples(table.read()) == [
        (Decimal("1.5"), date(2025, 1, 2), "kg")
    ]
    changes = collect_sorted_tuples(
        lake.table("forge", CHANGELOG_ENTITY).read(), "version", "bad_values"
    )
    assert changes == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 2), (5, 0)]

    invalid_update = Update(6, "add", "size", "int", value="large")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        apply_updates(lake, run, table, [*UPDATES, invalid_update])
    assert schema_version(table) == 5 and table.read().columns == [
        "weight",
        "due",
        "unit",
    ]


def test_malformed_updates_are_rejected(lake, run):
    with pytest.raises(ValueError, match="needs a new_name"):
        Update(1, "rename", "n")
    with pytest.raises(ValueError, match="without a gap"):
        apply_updates(lake, run, lake.table("bronze", "things"), UPDATES[1:])
