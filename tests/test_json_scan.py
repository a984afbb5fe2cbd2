"""Tests that chunked JSON scanning matches full parsing, on valid and malformed synthetic data."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count_distinct,
    left,
    length,
    lit,
    map_entries,
    sort_array,
    to_json,
)

from tallylake.jobs.monitoring.api_replies import infer_record_schemas
from tallylake.operators import json_scan
from tallylake.operators.envelopes import (
    describe_envelopes,
    record_maps,
    record_shapes,
    record_texts,
    unwrap_irregular,
    with_verdict,
)
from tallylake.operators.json_scan import ScanConfig
from tallylake.operators.path_types import infer_path_types
from tallylake.operators.unwrapping import first_list_rule
from tallylake.session import materialize
from tallylake.sources.api import REPLY_SCHEMA
from tests.support.rows import envelope, collect_sorted_tuples
from tests.test_envelopes import SHAPES, make_replies_with_bodies

SCAN_ALL_BODIES = ScanConfig(long_bytes=0, chunk_bytes=40)
NUMBERS = {
    "9007199254740993e0": "9007199254740993",
    "1" * 42: "1" * 42,
    "7" * 2000: "7" * 2000,
    "[1e39,-0.0,1.50]": f"[1{'0' * 39},0,1.5]",
    '{"a":[-1.5e-40]}': f'{{"a":[-0.{"0" * 39}15]}}',
    "1e100001": "1" + "0" * 100_001,
    "[1e99999999999,0e99999999999]": "[1e99999999999,0]",
}

TEXTS = st.text('"\\,[]{}: aé', max_size=4)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | TEXTS,
    lambda inner: st.lists(inner, max_size=8)
    | st.dictionaries(st.just("Data") | TEXTS, inner),
    max_leaves=30,
)


def exact(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


@settings(max_examples=400, deadline=None)
@given(
    VALUES,
    st.integers(1, 40),
    st.integers(0, 200),
    st.sampled_from([None, *'",]}\\', "NaN"]),
)
def test_scan_matches_full_parse_for_any_chunk_size(
    value, chunk_size, offset, corruption
):
    body = json.dumps({"a": [0, 1, 2, 3], "Data": value}, ensure_ascii=False)
    body = (
        body if corruption is None else body[:offset] + corruption + body[offset + 1 :]
    ).encode()
    outline, locations = json_scan._outline(
        json_scan._scan_sequentially(body, chunk_size), frozenset(["Data"])
    )
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        assert outline is None
        return
    assert locations
    for keys, _, count, fields, pages in locations:
        node, records = document, []
        for key in keys:
            node = node[key]
        for start, end, first_record_index in pages:
            assert first_record_index == len(records)
            records += [
                v for v in json.loads(b"[%b]" % body[start:end]) if isinstance(v, dict)
            ]
        assert records == (
            [node] if isinstance(node, dict) else [v for v in node if v in records]
        )
        assert (count, fields) == (len(records), sorted(set().union(*records)))
        assert isinstance(node, dict) or count == sum(isinstance(v, dict) for v in node)


@pytest.fixture(scope="module")
def bodies(spark):
    rng = random.Random(3)
    records = [{"a": n, "A": 'é"]\\' * n, "l": [{"x": n / 2}] * n} for n in range(4)]
    records = rng.choices([*records, {}, None, 7, [{"a": 0}]], k=60)
    shapes = [
        records,
        {"Lista": records},
        {"a": records, "Items": []},
        {"Registros": records},
    ]
    texts = [
        json.dumps(
            {"Messages": ["m" * 5000, 1], key: shape} if key else shape, indent=indent
        )
        for key, indent in (("Data", None), ("Result", 1), ("", None))
        for shape in shapes
    ]
    corrupted = [
        text[:offset] + text[offset + 1 :]
        for text in texts
        for offset in range(-600, 0, 97)
    ]
    numbers = [f'{{"Data":[{{"a":{number}}}]}}' for number in NUMBERS]
    scalars = [
        "",
        " 1 ",
        '"x"',
        '{"Data":0e1,"Result":{"a":1}}',
        '{"Data":[{},NaN,1,2,3]}',
    ]
    return materialize(
        make_replies_with_bodies(
            spark, *SHAPES, *texts, *corrupted, *numbers, *scalars
        ),
        "bodies",
    )


def verdicts(rows, scan, *rule):
    validated_df = with_verdict(rows, *rule, scan=scan)
    return collect_sorted_tuples(
        validated_df, "reply_id", "error", "message", "records", sort_array("fields")
    )


def paths(rows, scan):
    return collect_sorted_tuples(
        infer_path_types(record_shapes(rows, "variant", scan=scan), ["reply_id"])
    )


def irregular(rows, scan):
    records = collect_sorted_tuples(
        unwrap_irregular(rows.select("reply_id", "body"), scan=scan)
    )
    return [(*row[:-1], exact(row[-1])) for row in records]


@pytest.mark.parametrize(
    "result",
    [
        verdicts,
        irregular,
        lambda rows, scan: verdicts(
            rows, scan, first_list_rule("Result/Lista", "Data", "")
        ),
        lambda rows, scan: collect_sorted_tuples(describe_envelopes(rows, scan=scan)),
        lambda rows, scan: collect_sorted_tuples(
            record_texts(rows, {"x": "a", "y": "A", "z": "l"}, scan=scan)
        ),
        paths,
    ],
)
def test_results_match_with_and_without_scanning(bodies, result):
    assert result(bodies, SCAN_ALL_BODIES) == result(bodies, None)


def test_streaming_scan_matches_batch_result(spark, bodies, tmp_path):
    bodies.write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(REPLY_SCHEMA).parquet(str(tmp_path / "inbox"))
    writer = record_maps(stream_df, scan=SCAN_ALL_BODIES).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    columns = "reply_id", "record_pos", to_json(sort_array(map_entries("record")))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(output_df, *columns) == collect_sorted_tuples(
        record_maps(bodies), *columns
    )


def test_preserves_type_and_precision_of_numbers_of_any_size(spark):
    replies_df = make_replies_with_bodies(
        spark, *(f'{{"Data":[{{"n":{number}}}]}}' for number in NUMBERS)
    )
    assert collect_sorted_tuples(
        with_verdict(replies_df).select("error", "records").distinct()
    ) == [(None, 1)]
    texts = collect_sorted_tuples(record_texts(replies_df, {"n": "n"}), "reply_id", "n")
    assert [text for _, text in texts] == list(NUMBERS.values())
    records = collect_sorted_tuples(unwrap_irregular(replies_df), "reply_id", "record")
    assert [exact(record)["n"] for _, record in records] == list(map(exact, NUMBERS))


def test_reads_short_body_whose_expanded_numbers_exceed_variant_size_limit(spark):
    exponent, count = 1_000_000, 140
    records = ",".join(f'{{"id":{n},"n":1e{exponent}}}' for n in range(count))
    replies_df = make_replies_with_bodies(
        spark, f'{{"Data":[{records}]}}', envelope({"id": -1, "n": 2})
    )
    texts_df = record_texts(replies_df, {"id": "id", "n": "n"})
    actual = collect_sorted_tuples(
        texts_df, col("id").cast("int"), length("n"), left("n", lit(2))
    )
    assert actual == [(-1, 1, "2"), *((n, exponent + 1, "10") for n in range(count))]
    unwrapped = collect_sorted_tuples(
        unwrap_irregular(replies_df), "reply_id", "record_pos", "record"
    )
    assert [exact(row[-1])["n"] for row in unwrapped] == [
        Decimal(f"1e{exponent}")
    ] * count + [2]


@pytest.mark.parametrize("scan", [None, SCAN_ALL_BODIES])
def test_preserves_number_formatting_in_invalid_json(spark, scan):
    bodies = ["Limit: 1e3 calls", '{"Data":[{"n":1.50,"m":1E40']
    actual = collect_sorted_tuples(
        unwrap_irregular(make_replies_with_bodies(spark, *bodies), scan=scan),
        "reply_id",
        "record",
    )
    assert [json.loads(record) for _, record in actual] == [
        {"raw": body} for body in bodies
    ]


def test_single_type_conflict_widens_type_and_omits_nested_paths(spark):
    first = {
        "n": 1,
        "x": 1,
        "o": {"k": [[1], []], "K": None},
        "m": {"hidden": {"too": 1}},
        "e": [],
    }
    second = {"n": 2**63, "x": True, "o": None, "m": [1], "i": -(2**63), "b": False}
    schema_df = infer_record_schemas(
        make_replies_with_bodies(spark, envelope(first), envelope(second))
    )
    assert dict(collect_sorted_tuples(schema_df, "path", "data_type")) == {
        **{"n": "double", "x": "string", "m": "string", "i": "long", "b": "boolean"},
        **{
            "o": "struct",
            "o/K": "string",
            "o/k": "array",
            "o/k[]": "array",
            "o/k[][]": "long",
        },
        **{"e": "array", "e[]": "string"},
    }


def test_infers_one_path_per_dynamic_key(spark):
    bodies = [envelope({f"key {n} of {k}": n for n in range(1000)}) for k in range(100)]
    schema_df = infer_record_schemas(make_replies_with_bodies(spark, *bodies))
    assert collect_sorted_tuples(
        schema_df.groupBy("data_type").agg(count_distinct("path"))
    ) == [("long", 100_000)]
