"""Test the generic operators against brute-force implementations, with and without hot keys."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id
from pyspark.sql.types import StructType

from tallylake.operators import components
from tallylake.operators.dedupe import current, keep_first_copy
from tallylake.operators.hierarchy import build_ancestor_chains
from tallylake.operators.history import build_scd2_history
from tallylake.operators.schemas import (
    SchemaConflict,
    fit_to_stored,
    widen_type,
    deduplicate_field_names,
)
from tallylake.operators.sequences import (
    NEXT,
    OVERALL,
    PREVIOUS,
    RUNNING,
    SEGMENT,
    exact_median,
    with_sequence_columns,
    segment_by_range,
    segment_hot_keys,
)
from tallylake.operators.skew import find_hot_keys, lookup
from tallylake.operators.tabulate import union_batches
from tallylake.session import changed_settings, create_local_dataframe
from tests.support.rows import at, physical_plan, collect_sorted_tuples, values

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def skewed_rows(size=6000):
    """Return (key, position, value) rows. Key 0 has a third of them and one outlier position."""
    rng = random.Random(1)
    rows = [
        (0 if n % 3 == 0 else rng.randint(1, 500), n, rng.randint(0, 2))
        for n in range(size)
    ]
    return [*rows, (0, 2**62, None)]


def largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_keep_first_copy_preserves_first_row_values(spark):
    df = create_local_dataframe(
        spark, [(None, 2, "b"), (None, 1, None), (7, 3, "c")], "k int, n int, v string"
    )
    assert collect_sorted_tuples(keep_first_copy(df, ["k"], "n")) == [
        (None, 1, None, 2),
        (7, 3, "c", 1),
    ]


def test_current_breaks_ties_by_reply_id_and_record_position(spark):
    extracted_at = at("2025-01-01")
    rows = [
        ("k", extracted_at, 2, 0, "old"),
        ("k", extracted_at, 2, 1, "new"),
        ("k", extracted_at, 1, 9, "older"),
    ]
    schema = (
        "k string, _extracted_at timestamp, _reply_id int, _record_pos int, v string"
    )
    assert collect_sorted_tuples(
        current(create_local_dataframe(spark, rows, schema), "k"), "v"
    ) == [("new",)]


def test_current_deduplicates_before_shuffle(spark, capsys):
    df = spark.range(9).select(
        (col("id") % 2).alias("k"), col("id").alias("_extracted_at")
    )
    plan = physical_plan(current(df, "k"), capsys)
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_union_batches_matches_columns_by_name(spark):
    wide_df = create_local_dataframe(spark, [(1, 2)], "a int, b int")
    narrow_df = create_local_dataframe(spark, [(3,)], "b int")
    assert collect_sorted_tuples(union_batches([wide_df, narrow_df, narrow_df])) == [
        (None, 3),
        (None, 3),
        (1, 2),
    ]


def test_find_hot_keys_detects_only_skewed_keys(spark):
    df = create_local_dataframe(spark, skewed_rows(), "k int, n bigint, v int")
    hot_df = df.filter(find_hot_keys(df, ["k"]).matches(["k"]))
    assert set(collect_sorted_tuples(hot_df, "k")) == {(0,)}
    assert not find_hot_keys(df, ["n"])
    assert not find_hot_keys(df.limit(0), ["k"])


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_matches_left_join_and_avoids_partition_skew(spark, hot_key):
    rows = [(key or hot_key, n) for key, n, _ in skewed_rows()]
    names = {key: f"name {key}" for key in range(0, 400)}
    fact_df = create_local_dataframe(spark, rows, "k bigint, n bigint")
    dimension_df = create_local_dataframe(
        spark, [*names.items(), (None, "no match")], "k int, name string"
    )
    with changed_settings(
        spark, {**NO_AQE_OR_BROADCAST_CONFIG, "spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = lookup(fact_df, dimension_df, ["k"], spread_by=["n"])
        assert Counter(collect_sorted_tuples(joined_df)) == Counter(
            (key, n, names.get(key)) for key, n in rows
        )
        assert largest_partition_share(joined_df) < 0.15


def test_sequence_columns_continue_across_hot_key_segments(spark):
    rows = skewed_rows()
    segmented_df = segment_hot_keys(
        create_local_dataframe(spark, rows, "k int, n bigint, v int"), ["k"], "n"
    )
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            segmented_df.dropna(subset=SEGMENT).groupBy(SEGMENT).count()
        )
    ]
    assert sum(sizes) == 2001 and max(sizes) < 100

    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        positions = [None, *(n for _, n, _ in group), None]
        for row_number in range(1, len(positions) - 1):
            expected.append(
                (
                    key,
                    *positions[row_number - 1 : row_number + 2],
                    row_number,
                    len(positions) - 2,
                )
            )
    sequenced_df = with_sequence_columns(segmented_df, ["k"], ["n"])
    actual = collect_sorted_tuples(
        sequenced_df, "k", col(PREVIOUS)["n"], "n", col(NEXT)["n"], RUNNING, OVERALL
    )
    assert Counter(actual) == Counter(expected)


def test_range_segments_are_balanced_when_most_scores_tie(spark):
    rows = [(True, 0 if n % 10 else n - 3000, n) for n in range(6000)]
    order_by = ["score", "id"]
    segmented_df = segment_by_range(
        create_local_dataframe(spark, rows, "all boolean, score long, id long"),
        order_by,
    )
    assert max(Counter(values(segmented_df, SEGMENT)).values()) < len(rows) / 10
    ranked_rows = collect_sorted_tuples(
        with_sequence_columns(segmented_df, ["all"], order_by),
        RUNNING,
        "all",
        *order_by,
    )
    assert ranked_rows == [(rank, *row) for rank, row in enumerate(sorted(rows), 1)]


def test_sequence_columns_use_plain_window_without_hot_keys(spark, capsys):
    df = spark.range(100).select((col("id") % 9).alias("k"), "id")
    plan = physical_plan(
        with_sequence_columns(segment_hot_keys(df, ["k"], "id"), ["k"], ["id"]), capsys
    )
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_exact_median(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.choice([0, rng.randint(-50, 900)])) for key, _, _ in skewed_rows()
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    medians_df = exact_median(
        create_local_dataframe(spark, rows, "k int, v bigint"), ["k"], "v"
    )
    assert collect_sorted_tuples(medians_df) == [
        (k, len(v), statistics.median(v)) for k, v in sorted(groups.items())
    ]


def test_scd2_history_has_no_gaps_or_duplicate_versions(spark):
    rows = skewed_rows()
    observations_df = create_local_dataframe(
        spark, rows + rows[:900], "k int, n bigint, v int"
    )
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        starts = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        ends = [*(n for _, n, _ in starts[1:]), None]
        for version, ((_, start, value), end) in enumerate(zip(starts, ends), 1):
            expected.append((key, version, value, start, end, end is None))
    assert (
        collect_sorted_tuples(build_scd2_history(observations_df, ["k"], "n", ["v"]))
        == expected
    )


def test_ancestor_chains_stop_at_roots_orphans_and_cycles(spark):
    rng = random.Random(3)
    parents = {n: n - 1 for n in range(1, 70)} | {0: None}
    parents |= {n: rng.choice([None, 999, *range(60, 160)]) for n in range(100, 160)}
    parents |= {n: 200 + (n - 199) % 21 for n in range(200, 221)} | {300: 300, 301: 210}
    expected = []
    for node in sorted(parents):
        chain = [node]
        while (parent := parents[chain[-1]]) in parents and parent not in chain:
            chain.append(parent)
        status = "ok" if parent is None else "cycle" if parent in chain else "orphan"
        expected.append((node, chain, status))
    nodes_df = create_local_dataframe(spark, parents.items(), "node int, parent int")
    assert (
        collect_sorted_tuples(build_ancestor_chains(nodes_df, "node", "parent"))
        == expected
    )


@pytest.mark.parametrize(
    "changed", [{}, NO_AQE_OR_BROADCAST_CONFIG], ids=["merged", "scattered"]
)
def test_connected_components_on_chain_star_and_random_graphs(spark, changed):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(2000)] + [
        (-(2**63), n) for n in range(5000, 8000)
    ]
    edges += [
        (rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000))
        for _ in range(700)
    ]
    edges += [(2**63 - 1, 2**63 - 1), *edges[:50]]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    with changed_settings(spark, changed):
        labels_df = components.connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        )
        actual_df = labels_df.groupBy("root").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
    expected = [
        sorted(component)
        for node, component in component_by_node.items()
        if node == min(component)
    ]
    assert values(actual_df, "nodes") == sorted(expected)


@pytest.mark.parametrize(
    ("new", "stored", "fitted"),
    [
        (
            "a bigint, b array<bigint>",
            "a double, b array<string>",
            "a double, b array<string>",
        ),
        ("a struct<x: boolean>, n bigint", "a string, old date", "a string, n bigint"),
        (
            "a struct<>, b struct<>",
            "a struct<x: bigint>",
            "a struct<x: bigint>, b string",
        ),
    ],
)
def test_incoming_types_are_coerced_to_stored_schema(spark, new, stored, fitted):
    new, stored, fitted = map(StructType.fromDDL, (new, stored, fitted))
    assert fit_to_stored(new, stored) == fitted


def test_incompatible_type_raises_schema_conflict(spark):
    with pytest.raises(SchemaConflict, match="a is stored as bigint"):
        fit_to_stored(StructType.fromDDL("a boolean"), StructType.fromDDL("a bigint"))


def test_incoming_double_widens_stored_bigint(spark):
    new_schema, stored_schema = map(
        StructType.fromDDL, ("a double", "a bigint, b bigint")
    )
    assert widen_type(
        stored_schema, fit_to_stored(new_schema, stored_schema)
    ) == StructType.fromDDL("a double, b bigint")


def test_field_names_differing_only_in_case_are_renamed(spark):
    schema = StructType.fromDDL("a int, A array<struct<b: int, B: int>>, t int")
    expected = StructType.fromDDL("a int, A_ array<struct<b: int, B_: int>>, t_ int")
    assert deduplicate_field_names(schema, frozenset(["t"])) == expected
