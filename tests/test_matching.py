"""Tests comparing fuzzy customer matching to brute force. Names and tax IDs are synthetic."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import col, crc32, when

from tallylake.functions.text import tax_id
from tallylake.jobs.silver.entities import CUSTOMERS
from tallylake.jobs.silver.matching import (
    CHARS_PER_EDIT,
    comparable_name,
    propose_matches,
)
from tallylake.operators.edit_search import find_candidate_pairs
from tallylake.queries.silver.links import customer_fuzzy_match
from tallylake.session import create_local_dataframe
from tallylake.sources.folders import ParquetExport
from tests.support.exports import arrow_table
from tests.support.rows import REFERENCE_TIME, evaluate, collect_sorted_tuples


def customers(spark, rows):
    bronze_rows = [
        (row[0], "env", *row[1:], None, None, None, REFERENCE_TIME, "clientes")
        for row in rows
    ]
    return spark.createDataFrame(arrow_table("bronze_customers", bronze_rows))


def is_within_one_error(left, right):
    left, right = sorted((left, right), key=len)
    if len(left) < len(right):
        return any(right[:i] + right[i + 1 :] == left for i in range(len(right)))
    mismatches = [i for i in range(len(left)) if left[i] != right[i]]
    if len(mismatches) == 2:
        first, second = mismatches
        return second == first + 1 and (left[first], left[second]) == (
            right[second],
            right[first],
        )
    return len(mismatches) <= 1


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_name_comparison_ignores_accents_punctuation_and_legal_suffixes(spark):
    names = {
        " João D'Ávila ": "joaodavila",
        "Peças S.A. Filial": "pecas",
        "Peças Ltda - Em Recuperação": "pecas",
        "ME Mesa Salame": "memesasalame",
        " - ": None,
    }
    assert evaluate(spark, comparable_name, list(names)) == list(names.values())


def test_matches_by_tax_id_and_falls_back_to_name(spark):
    rows = [
        ("1", "Marisa Torgol Ltda", "123.456.789-01"),
        ("2", "Outro Nome", "12345678901"),
        ("3", "MARIZA TORGOL", "000.000.000-00"),
        ("4", "Marisa Torgol", "98765432100"),
        ("5", "Ana", None),
        ("6", "Ana", None),
        ("7", None, None),
        ("8", "None", None),
    ]
    actual = collect_sorted_tuples(
        propose_matches(customers(spark, rows)), "id", "match_id", "basis"
    )
    assert actual == [("2", "1", "tax_id"), ("3", "1", "name"), ("6", "5", "name")]


@pytest.mark.parametrize(
    ("known", "unknown", "is_proposed"),
    [
        ("Vale S.A.", "Vale SA", True),
        ("Vale S.A.", "Vala SA", False),
        ("Transportes Albuquerque", "Tramsportes Albuqerque", True),
        ("Transportes Albuquerque", "Tramsportes Albuqerqui", False),
        ("Marisa Torgol", "Torgol, Marisa", True),
    ],
)
def test_limits_edits_by_name_length_and_ignores_word_order(
    spark, known, unknown, is_proposed
):
    customers_df = customers(spark, [("1", unknown, None), ("2", known, "12345678901")])
    assert (
        collect_sorted_tuples(propose_matches(customers_df), "id", "match_id")
        == [("1", "2")] * is_proposed
    )


def test_handles_duplicate_rows_and_empty_table(spark, export_folder):
    matches_df = customer_fuzzy_match(spark, export_folder("awkward"))
    assert collect_sorted_tuples(matches_df, "id", "match_id", "similarity") == [
        ("c2", "c1", None),
        ("c3", "c1", None),
    ]
    assert customer_fuzzy_match(spark, export_folder("empty")).isEmpty()


def test_best_match_agrees_with_brute_force_search(spark):
    rng = random.Random(5)
    rows = [
        (
            f"{n:04}",
            "".join(
                rng.choices(
                    "abc", k=rng.randint(CHARS_PER_EDIT - 1, CHARS_PER_EDIT + 2)
                )
            ),
            f"{n:011}" if n % 9 == 0 else None,
        )
        for n in range(1, 500)
    ]
    expected = []
    for id_, name, tax in rows:
        best_match = min(
            (other_tax is None, other_tax is not None and other_name != name, other_id)
            for other_id, other_name, other_tax in rows
            if name == other_name
            or (
                min(len(name), len(other_name)) >= CHARS_PER_EDIT
                and is_within_one_error(name, other_name)
            )
        )
        if tax is None and best_match[-1] != id_:
            expected.append((id_, best_match[-1]))
    assert (
        collect_sorted_tuples(propose_matches(customers(spark, rows)), "id", "match_id")
        == expected
    )


def test_finds_matches_among_names_with_common_prefix(spark):
    rng, rows, expected = random.Random(7), [], []
    # When many names share a prefix, lookup uses deletion variants if short and n-grams if long.
    for prefix in ("condominioresidencial", "x" * 73, "yz" * 60):
        suffixes = [
            "".join(rng.choices("abc", k=rng.randint(5, 9))) for _ in range(150)
        ]
        group = [
            (
                f"{len(rows) + n:04}",
                suffix,
                f"{len(rows) + n:011}" if n % 6 == 0 else None,
            )
            for n, suffix in enumerate(suffixes, 1)
        ]
        rows += [(id_, prefix + suffix, tax) for id_, suffix, tax in group]
        for id_, suffix, tax in group:
            best_match = min(
                (
                    other_tax is None,
                    other_tax
                    and (suffix != other_suffix)
                    + (not is_within_one_error(suffix, other_suffix))
                    or 0,
                    other_id,
                )
                for other_id, other_suffix, other_tax in group
                if edit_distance(suffix, other_suffix) <= 2
            )
            if tax is None and best_match[-1] != id_:
                expected.append((id_, best_match[-1]))
    assert (
        collect_sorted_tuples(propose_matches(customers(spark, rows)), "id", "match_id")
        == expected
    )


def test_name_matching_precision_and_recall_with_masked_tax_ids(spark, export_folder):
    bronze_df = ParquetExport(spark, export_folder("sf0.1"))["bronze_customers"]
    latest_df = CUSTOMERS.newest(bronze_df).filter(tax_id("cpf_cnpj").isNotNull())
    ground_truth = dict(
        collect_sorted_tuples(propose_matches(latest_df), "id", "match_id")
    )
    is_distractor = (crc32("id") % 5 == 0) & ~col("id").isin(*ground_truth.values())
    is_masked = col("id").isin(*ground_truth) | is_distractor
    masked_df = latest_df.withColumn("cpf_cnpj", when(~is_masked, col("cpf_cnpj")))
    proposed = dict(collect_sorted_tuples(propose_matches(masked_df), "id", "match_id"))
    true_positives = len(proposed.items() & ground_truth.items())
    assert true_positives >= 0.9 * len(ground_truth) and true_positives >= 0.9 * len(
        proposed
    )


def test_candidate_count_stays_bounded_for_names_with_common_prefix(spark):
    def count_candidates_per_name(count):
        rng = random.Random(count)
        prefix = "associacaodosmoradoresdocondominio" * 3
        names = [
            prefix + "".join(rng.choices(string.ascii_lowercase, k=20))
            for _ in range(count)
        ]
        rows = [(number, name, True) for number, name in enumerate(names)]
        names_df = create_local_dataframe(
            spark, rows, "number long, name string, is_asking boolean"
        )
        return find_candidate_pairs(names_df).count() / count

    assert count_candidates_per_name(300) < 1.1 and count_candidates_per_name(900) < 1.5


def test_chars_per_edit_is_configurable(spark):
    customers_df = customers(
        spark, [("1", "Vala SA", None), ("2", "Vale S.A.", "12345678901")]
    )
    assert collect_sorted_tuples(
        propose_matches(customers_df, letters_per_error=4), "id", "match_id"
    ) == [("1", "2")]
