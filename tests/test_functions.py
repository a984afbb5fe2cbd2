"""Tests for column expressions: text parsing, name normalization, type casts and JSON values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallylake.functions.dates import iso_week_key
from tallylake.functions.declared_types import (
    cast_to_declared,
    parse_declared_types,
    to_spark_type,
)
from tallylake.functions.json_values import Json, infer_json_type, with_parsed_json
from tallylake.functions.names import (
    normalize_name,
    normal_name_of,
    normalize_column_names,
)
from tallylake.functions.text import amount, clean, day, digits, label, tax_id
from tallylake.session import create_local_dataframe
from tests.support.rows import evaluate, collect_sorted_tuples, values

NAMES = {
    "Código": "codigo",
    "Razão Social": "razao_social",
    "Valor.Total": "valor_total",
    "Observações": "observacoes",
    "DataEmissão": "dataemissao",
    "Mês-Referência": "mês_referência",
    "CPF/CNPJ": "cpf/cnpj",
    "Valor (R$)": "valor_(r$)",
    "ÁREA ÚTIL": "area_util",
}


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (clean, {" a b ": "a b", "\ta": "\ta", "NaN": "NaN"}),
        (clean, dict.fromkeys([" None ", "nan", "", None])),
        (label, {" negociação ": "NEGOCIAÇÃO", "None": None, None: None}),
        (digits, {"012.3-4": "01234", "sem": None, "١٢": None}),
        (
            tax_id,
            {"123.456.789-01": "12345678901", "111.111.111-11": None, "123": None},
        ),
        (
            amount,
            {" -1.5 ": Decimal("-1.50"), "9" * 13: Decimal("9" * 13), "9" * 14: None},
        ),
        (
            amount,
            dict.fromkeys(
                ["1.234,56", "1e+16", "12.345", ".5", "+1", "1\n", "n/d", None]
            ),
        ),
        (day, {"7/1/2026": date(2026, 1, 7), " 29/02/2024 ": date(2024, 2, 29)}),
        (
            day,
            dict.fromkeys(
                ["31/02/2025", "2025-03-04", "01/01/0001", "1/1/2100", "1/1/25"]
            ),
        ),
    ],
)
def test_cleans_and_parses_text(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


def test_iso_week_key_uses_week_based_year(spark):
    dates = ["2024-12-29", "2024-12-30", "2021-01-03"]
    weeks = evaluate(spark, lambda col: iso_week_key(col.cast("date")), dates)
    assert weeks == ["2024-W52", "2025-W01", "2020-W53"]


def test_name_normalization_matches_in_python_and_spark(spark):
    assert {field: normalize_name(field) for field in NAMES} == NAMES
    assert evaluate(spark, normal_name_of, list(NAMES)) == list(NAMES.values())


@given(st.text())
def test_normalize_name_is_idempotent(field):
    assert normalize_name(normalize_name(field)) == normalize_name(field)


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select(lit(1).alias("A.b"), lit(2).alias("Número"))
    assert normalize_column_names(df).columns == ["a_b", "numero"]
    with pytest.raises(ValueError, match="a_b"):
        normalize_column_names(df.withColumn("a-B", lit(3)))


@pytest.mark.parametrize(
    ("declared", "expected"),
    {
        " integer ": "int",
        "BIGINT": "bigint",
        "bool": "boolean",
        "FLOAT": "float",
        "double precision": "double",
        "DECIMAL( 10 , 2 )": "decimal(10,2)",
        "DECIMAL(10)": "decimal(38,10)",
        "DECIMAL": "decimal(38,10)",
        "DATE": "date",
        "TIMESTAMP": "timestamp",
        **dict.fromkeys(
            ["VARCHAR(2)", "TEXT", "DATETIME", "SMALLINT", "INT(11)"], "string"
        ),
    }.items(),
)
def test_maps_declared_types_to_spark_types(declared, expected):
    assert to_spark_type(declared).simpleString() == expected


@pytest.mark.parametrize(
    "columns",
    [[], [{"name": "a"}], [{"datatype": "INT"}], [{"name": "a", "datatype": " "}]],
)
def test_incomplete_declarations_are_rejected(columns):
    with pytest.raises(ValueError):
        parse_declared_types(columns)


@pytest.mark.parametrize(
    ("declared", "cases"),
    [
        ("INT", {" +42\t": 42, "1.0": None, "nan": None, "9999999999": None}),
        ("BOOLEAN", {"True": True, "N": False, "S": None}),
        (
            "DECIMAL(4,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "15e-1": Decimal("1.50"),
                "0e50": Decimal("0.00"),
                "1e-999999999": Decimal("0.00"),
                **dict.fromkeys(["100", "1.234,56", "١", "1d"]),
            },
        ),
    ],
)
def test_cast_returns_null_for_invalid_values(spark, declared, cases):
    df = create_local_dataframe(spark, enumerate(cases), "n int, `a.b` string")
    cast_df = cast_to_declared(
        df, {"a.b": to_spark_type(declared), "N": to_spark_type("DATE")}
    )
    assert collect_sorted_tuples(cast_df) == list(enumerate(cases.values()))


def test_strict_cast_rejects_invalid_values_but_allows_nulls(spark):
    types = {"a": to_spark_type("INT")}
    valid_df = create_local_dataframe(spark, [["1"], [None]], "a string")
    assert values(cast_to_declared(valid_df, types, strict=True), "a") == [None, 1]
    with pytest.raises(PySparkException, match="Column a"):
        cast_to_declared(
            create_local_dataframe(spark, [["x"]], "a string"), types, strict=True
        ).collect()


def parsed(spark, texts, extract):
    df = create_local_dataframe(spark, enumerate(texts), "n int, text string")
    df = with_parsed_json(df, F.col("text"), "json", plain_numbers=True)
    return [
        value
        for _, value in collect_sorted_tuples(df, "n", extract(Json.parsed("json")))
    ]


def test_only_strict_json_is_parsed(spark):
    invalid = [
        None,
        "",
        "503 Busy",
        "{} x",
        "[1]]",
        "1,2",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01e1",
        '"a',
    ]
    assert parsed(spark, invalid, lambda json: json.source) == [None] * len(invalid)
    json_types = {
        " null ": "null",
        "[]": "array",
        "{}": "object",
        '""': "string",
        "-1": "number",
    }
    assert parsed(
        spark, json_types, lambda json: infer_json_type(json.opening)
    ) == list(json_types.values())


def test_formats_numbers_in_plain_notation_and_preserves_strings(spark):
    cases = {
        "1.50": "1.5",
        "24.0": "24",
        "1e+16": "10000000000000000",
        "-2.5E-7": "-0.00000025",
        "12345678901234567.891": "12345678901234567.891",
        "1e39": "1" + "0" * 39,
        "-1e-40": "-0." + "0" * 39 + "1",
        "9007199254740993e0": "9007199254740993",
        "0.0120e3": "12",
        "0e5": "0",
        "123456789" * 5 + ".500": "123456789" * 5 + ".5",
        "1e999999999999": "1e999999999999",
        '"1e3"': "1e3",
        '[ 1e0, "' + "\\n" * 100_000 + '"]': '[1,"' + "\\n" * 100_000 + '"]',
        '{"b\\"1e1": [1e1, true], "a": "\\u00e9"}': '{"a":"é","b\\"1e1":[10,true]}',
    }
    assert parsed(spark, cases, lambda json: json.cast("string")) == list(
        cases.values()
    )
