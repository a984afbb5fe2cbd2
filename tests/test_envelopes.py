"""Tests for parsing API response envelopes. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    length,
    lit,
    repeat,
    spark_partition_id,
)

from tallylake.operators.envelopes import (
    describe_envelopes,
    record_texts,
    unwrap_irregular,
    with_verdict,
)
from tallylake.operators.tabulate import summarize_batches, build_text_table
from tallylake.session import materialize
from tests.support.rows import envelope, physical_plan, replies, collect_sorted_tuples

# Response body -> expected (error, record count, shape, record count from unwrap_irregular).
SHAPES = {
    '{"Data":[{"a":1},null,{"a":2}]}': (None, 2, "list", 2),
    '{"Data":{"a":1}}': (None, 1, "object", 1),
    '{"Data":[]}': (None, 0, "list", 0),
    '{"Data":{}}': (None, 1, "object", 0),
    '{"Data":null}': (None, 0, "null", 0),
    '{"Data":"7"}': (None, 0, "scalar", 0),
    '{"Data":{"Lista":[{"a":1},{"a":2}]}}': (None, 1, "object", 2),
    '{"Data":{"Lista":[],"Registros":[{"a":1},{"a":2}]}}': (None, 1, "object", 2),
    '{"Data":{"Lista":[]}}': (None, 1, "object", 0),
    '{"Data":[],"Result":[{"a":1}]}': (None, 0, "list", 1),
    '{"Items":[{"a":1}]}': ("rejected", 0, "no_data", 1),
    '[{"a":1}]': ("rejected", 0, "no_data", 1),
    '{"Success":false,"Data":[{"a":1}]}': ("rejected", 0, "list", 1),
    '{"Success":"false","Data":[]}': (None, 0, "list", 0),
    "<html>": ("not_json", 0, "not_json", 1),
    None: ("not_json", 0, "no_body", 1),
}


def make_replies_with_bodies(spark, *bodies):
    return replies(spark, [("env", "endpoint", "", 200, body) for body in bodies])


def test_classifies_envelope_shapes_and_counts_records(spark):
    replies_df = make_replies_with_bodies(spark, *SHAPES)
    irregular_counts_df = unwrap_irregular(replies_df).groupBy("reply_id").count()
    result_df = (
        describe_envelopes(with_verdict(replies_df))
        .join(irregular_counts_df, "reply_id", "left")
        .fillna(0)
    )
    actual = collect_sorted_tuples(
        result_df, "reply_id", "error", "records", "shape", "count"
    )
    assert [row[1:] for row in actual] == list(SHAPES.values())


def test_validates_http_status_before_body(spark):
    replies_df = replies(
        spark, [("env", "e", "", code, envelope({})) for code in (None, 199, 299, 300)]
    )
    actual = collect_sorted_tuples(
        with_verdict(replies_df), "reply_id", "error", "records"
    )
    assert actual == [(1, "timeout", 0), (2, "http", 0), (3, None, 1), (4, "http", 0)]


def test_json_keys_are_case_sensitive(spark):
    texts_df = record_texts(
        make_replies_with_bodies(spark, envelope({"a": 1, "A": [True]})),
        {"x": "A", "y": "a"},
    )
    assert collect_sorted_tuples(texts_df, "x", "y") == [("[true]", "1")]


def test_coalesces_colliding_keys_and_reserves_audit_column_names(spark):
    body = envelope(
        {"A.b": None, "a b": "second", "a-b": "third", "_Note": "mine", "": "blank"}
    )
    replies_df = make_replies_with_bodies(spark, body)
    fields = summarize_batches(with_verdict(replies_df), "endpoint")["endpoint"].fields
    result_df = build_text_table(replies_df, fields, {"_note": lit("audit")})
    assert result_df.first().asDict() == {
        "a_b": "second",
        "source-": "blank",
        "source-_note": "mine",
        "_note": "audit",
    }


@pytest.mark.parametrize(
    "step",
    [
        lambda df: with_verdict(df).filter("error IS NULL AND records > 0"),
        lambda df: record_texts(df, {"a": "a"}).filter("a IS NOT NULL"),
        lambda df: unwrap_irregular(df).filter("source = 'Data'"),
    ],
)
def test_parses_body_once_without_python_udfs(spark, export_folder, capsys, step):
    replies_df = spark.read.parquet(f"{export_folder('awkward')}/api_replies.parquet")
    plan = physical_plan(step(replies_df), capsys)
    assert plan.count("parseJson") == 1 and "Python" not in plan


def make_long_reply(spark, prefix: str, fragment: str, repeat_count: int, suffix: str):
    """Return a single-reply DataFrame whose large body is generated on an executor."""
    repeated = repeat(lit(fragment), (col("reply_id") * repeat_count).cast("int"))
    body = concat(lit(prefix), repeated, lit(suffix))
    return materialize(make_replies_with_bodies(spark, ""), "reply").withColumn(
        "body", body
    )


def test_reads_entire_body_exceeding_variant_size_limit(spark):
    record = '{"text":"' + "x" * 14_000 + '"},'
    replies_df = make_long_reply(
        spark, '{"Messages":["big"],"Data":[', record, 10_000, 'null,{"n":1e2}]}'
    )
    assert collect_sorted_tuples(
        with_verdict(replies_df), "error", "message", "records"
    ) == [(None, "big", 10_001)]
    assert collect_sorted_tuples(
        describe_envelopes(replies_df), "shape", "snapshot_values"
    ) == [("list", 10_002)]
    texts_df = record_texts(replies_df, {"n": "n", "text": "text"}, spread=True)
    partition_count = count_distinct("task")
    summary_df = texts_df.withColumn("task", spark_partition_id()).agg(
        F.sum(length("text")), F.max("n"), partition_count
    )
    assert collect_sorted_tuples(summary_df) == [(140_000_000, "100", 4)]
    assert collect_sorted_tuples(
        unwrap_irregular(replies_df).groupBy("source").count()
    ) == [("Data", 10_001)]


@pytest.mark.parametrize(
    ("closing", "error"), [('"}]}', None), ('"}]', "not_json"), ('"}]} x', "not_json")]
)
def test_reads_very_long_string_with_strict_json_validation(spark, closing, error):
    replies_df = make_long_reply(spark, '{"Data":[{"text":"', "x", 21_000_000, closing)
    assert collect_sorted_tuples(with_verdict(replies_df), "error") == [(error,)]
    lengths = collect_sorted_tuples(
        record_texts(replies_df, {"text": "text"}), length("text")
    )
    assert lengths == ([] if error else [(21_000_000,)])


def test_all_rules_extract_small_record_from_oversized_envelope(spark):
    replies_df = make_long_reply(
        spark, '{"Data":{"Id":1},"Log":"', "x", 140_000_000, '","Items":[{"Id":2}]}'
    )
    assert collect_sorted_tuples(
        describe_envelopes(replies_df), "shape", "snapshot_values"
    ) == [("object", 1)]
    assert collect_sorted_tuples(unwrap_irregular(replies_df), "source", "record") == [
        ("Data", '{"Id":1}')
    ]


def test_extracts_text_from_record_exceeding_variant_size_limit(spark):
    replies_df = make_long_reply(
        spark, '{"Data":{"n":[1e39],"text":"', "x", 140_000_000, '"}}'
    )
    texts_df = record_texts(replies_df, {"n": "n", "text": "text"})
    assert collect_sorted_tuples(texts_df, "n", length("text")) == [
        (f"[1{'0' * 39}]", 140_000_000)
    ]
