"""Test that duplicates are detected exactly without shuffling unique rows. Data is synthetic."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.jobs.ingestion.bronze import compact
from tallylake.jobs.quality.rules import find_duplicate_keys
from tallylake.operators import repeats
from tallylake.session import changed_settings, create_local_dataframe
from tests.support.rows import at, collect_sorted_tuples
from tests.support.shuffles import count_shuffled_rows


@pytest.fixture(
    params=[1, repeats.FILTER_WORDS], ids=["crowded filter", "roomy filter"]
)
def any_filter(request, monkeypatch):
    monkeypatch.setattr(repeats, "FILTER_WORDS", request.param)


@pytest.fixture
def few_repeats(spark):
    """Yield 1,000 keys with a note column; ten of them are duplicated in another partition."""
    ids_df = spark.range(1000).union(spark.range(10))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield ids_df.select(
            col("id").cast("string").alias("key"), F.hex("id").alias("note")
        )


def test_compaction_shuffles_only_duplicate_rows(few_repeats):
    target = Mock()
    compact(few_repeats, target)
    written_df = target.replace.call_args.args[0]
    assert written_df.count() == 1000
    assert count_shuffled_rows(written_df, "note") == 20


@pytest.mark.parametrize("partition_by", [(), ("count",)])
def test_compaction_deduplicates_edge_case_rows(spark, lake, any_filter, partition_by):
    # Spark's hash skips nulls, so the first two rows collide even though they are distinct.
    edge_cases = [
        ("a", None),
        (None, "a"),
        ("A", None),
        ("a ", None),
        ("a", ""),
        (None, None),
        ("", ""),
    ]
    regular_pairs = [(str(n), "x") for n in range(100)]
    rows = [
        (*pair, None, "p")
        for pair in [
            *edge_cases,
            *regular_pairs,
            *edge_cases[4:],
            *regular_pairs[:40],
            *edge_cases[5:6] * 50,
        ]
    ]
    schema = "word string, bits string, `a.b` string, count string"
    table = lake.table("bronze", "titulos")
    table.append(
        create_local_dataframe(spark, rows, schema).repartition(3), partition_by
    )
    assert compact(table.read(), table, partition_by) == len(set(rows))
    assert table.read().columns == ["word", "bits", "a.b", "count"]
    assert Counter(collect_sorted_tuples(table.read())) == Counter(set(rows))


def test_compacting_empty_input_writes_empty_table(spark, lake):
    table = lake.table("bronze", "titulos")
    assert compact(create_local_dataframe(spark, [], "key string"), table) == 0
    assert table.read().columns == ["key"] and table.read().isEmpty()


def test_find_duplicate_keys_shuffles_only_rows_with_duplicate_keys(few_repeats):
    duplicates_df = find_duplicate_keys(few_repeats, "key")
    assert collect_sorted_tuples(duplicates_df) == [
        (str(n), None, 2, 1) for n in range(10)
    ]
    assert count_shuffled_rows(duplicates_df, "note") == 20


def test_find_duplicate_keys_handles_edge_cases(spark, any_filter):
    first_load = at("2025-01-01T03:00")
    second_load = at("2025-01-02T03:00")
    rows = [
        *((str(n), first_load, "x", None) for n in range(200)),
        *[
            (None, first_load, "x", None),
            ("", None, None, None),
            ("copied", first_load, "x", None),
        ]
        * 2,
        *[
            ("copied", second_load, "x", None),
            ("Copied", first_load, "x", None),
            ("0 ", first_load, "x", None),
        ],
        *[("shifted", first_load, "x", None), ("shifted", first_load, None, "x")],
        *(("hot", second_load, str(n % 7), None) for n in range(100)),
    ]
    schema = "id int, word string, loaded timestamp, bits string, hash string"
    df = create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], schema
    ).repartition(3)
    assert collect_sorted_tuples(
        find_duplicate_keys(df, "word", "loaded", ignore=["id"])
    ) == [
        ("", None, 2, 1),
        ("copied", first_load, 2, 1),
        ("hot", second_load, 100, 7),
        ("shifted", first_load, 2, 2),
    ]
    duplicates_across_loads = collect_sorted_tuples(
        find_duplicate_keys(df, "word", ignore=["id"]), "key_value", "variants"
    )
    assert duplicates_across_loads == [
        ("", 1),
        ("copied", 2),
        ("hot", 7),
        ("shifted", 2),
    ]
    assert (
        collect_sorted_tuples(find_duplicate_keys(df.limit(0), "word", "loaded")) == []
    )
