"""Tests for secret detection and redaction. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tallylake.llm.secret_scan import (
    CANDIDATE_PATTERN,
    build_corpus_dictionary,
    find_candidates,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
)
from tallylake.session import create_local_dataframe
from tests.llm.corpus import SYLLABLES, documents, sort_rows, edge_case_rows, prose
from tests.support.rows import evaluate, physical_plan, collect_sorted_tuples

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def finding(seed: int) -> tuple:
    """Generate a labeled finding. The label of a hex value depends only on the preceding keyword."""
    rng = random.Random(seed)
    alphanumeric = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 44))
    )
    hexadecimal = rng.randbytes(20).hex()
    word = "".join(rng.choices(SYLLABLES[:-2], k=rng.randint(8, 14)))
    value, prefix, is_secret = [
        (alphanumeric, "", True),
        (hexadecimal, "password = ", True),
        (hexadecimal, "commit ", False),
        (word, rng.choice(["", "password = "]), False),
    ][seed % 4]
    return (
        value,
        f"{prose(seed, 4)} {prefix}",
        f" {prose(-seed, 4)}",
        "notes",
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    dictionary = build_corpus_dictionary(
        documents(spark, [(n, prose(n, 500)) for n in range(30)])
    )
    rows = [
        *map(finding, range(400)),
        (None, None, None, None, True),
        ("a" * 20, None, None, None, None),
    ]
    return fit_secret_model(
        create_local_dataframe(spark, rows, FINDINGS_SCHEMA), dictionary
    )


def test_detects_held_out_secrets_without_false_positives(spark, model):
    cases = {seed: finding(seed) for seed in range(1000, 1200)}
    docs_df = documents(
        spark,
        [(n, f"{case[1]}{case[0]}{case[2]}", case[3]) for n, case in cases.items()],
    )
    expected = [(n, len(case[1]), len(case[0])) for n, case in cases.items() if case[4]]
    assert (
        collect_sorted_tuples(scan_secrets(docs_df, model), "doc_id", "start", "length")
        == expected
    )


def test_candidate_offsets_match_regex_on_edge_case_rows(spark):
    value = finding(0)[0]
    rows = [
        *edge_case_rows(),
        *[(1, f"{value} é 字 {value}=={value}")] * 2,
        (None, f"{prose(1, 20_000)} {value}"),
    ]
    candidates_df = find_candidates(documents(spark, rows))
    assert collect_sorted_tuples(
        candidates_df, "key.doc_id", "start", "candidate"
    ) == sort_rows(
        (doc_id, match.start(), match[0])
        for doc_id, text in set(rows)
        for match in re.finditer(CANDIDATE_PATTERN, text or "")
    )


def test_redacts_only_secrets(spark, model):
    secret, commit_hash = finding(1)[0], finding(2)[0]
    template = "commit {} sets password = {} here"
    docs_df = documents(
        spark, [(1, template.format(commit_hash, secret)), *edge_case_rows()]
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, template.format(commit_hash, "[SECRET]")), *edge_case_rows()]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sort_rows(expected)


def test_detects_and_redacts_short_and_punctuated_values(spark, model):
    cases = [
        ('password = "{}" here', "Tr0ub4dor&3"),
        ("see postgres://app:{}@host/db", "s3cr3t@Pw"),
        ("é DB_PWD={}; next", "x!9"),
        ("{{'secret': '{}'}}", "two words"),
        ('token = "{}"', finding(1)[0]),
    ]
    docs_df = documents(
        spark,
        [(n, template.format(value)) for n, (template, value) in enumerate(cases)],
    )
    assert collect_sorted_tuples(
        find_candidates(docs_df), "key.doc_id", "start", "candidate"
    ) == [
        (n, template.format(value).index(value), value)
        for n, (template, value) in enumerate(cases)
    ]
    assert collect_sorted_tuples(
        redact_secrets(docs_df, model, threshold=0), "doc_id", "text"
    ) == [(n, template.format("[SECRET]")) for n, (template, _) in enumerate(cases)]


def test_merges_overlapping_candidates(spark, model):
    value = f"{finding(0)[0]}.{finding(4)[0]}"
    docs_df = documents(spark, [(1, f'token = "{value}" {finding(8)[0]}')])
    assert find_candidates(docs_df).count() == 4
    assert collect_sorted_tuples(
        scan_secrets(docs_df, model, threshold=0), "start", "length", "sha256"
    ) == [
        (start, len(text), hashlib.sha256(text.encode()).hexdigest())
        for start, text in ((9, value), (11 + len(value), finding(8)[0]))
    ]


def test_scan_does_not_hang_on_megabyte_of_repeated_keywords(spark, model):
    keywords = "key_" * 250_000
    findings_df = scan_secrets(
        documents(spark, [(1, keywords), (2, f"{keywords}: x!9")]), model, threshold=0
    )
    expected = [(1, 0, len(keywords)), (2, 0, len(keywords)), (2, len(keywords) + 2, 3)]
    assert collect_sorted_tuples(findings_df, "doc_id", "start", "length") == expected


def test_sql_scores_match_fitted_random_forest_votes(spark, model, monkeypatch):
    original_fit = RandomForestClassifier.fit
    captured = []

    def spy_fit(classifier, train_df):
        captured.extend([original_fit(classifier, train_df), train_df])
        return captured[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    rows = [(*finding(seed)[:4], seed % 3 == 0) for seed in range(60)]
    noisy_df = create_local_dataframe(spark, rows, FINDINGS_SCHEMA)
    scored_df = fit_secret_model(noisy_df, model.dictionary, trees=4).scored(noisy_df)
    forest, train_df = captured
    votes = [
        sum(tree.predict(row.features) for tree in forest.trees)
        for row in train_df.collect()
    ]
    assert collect_sorted_tuples(scored_df, "score") == sorted(
        (count / 4,) for count in votes
    )
    assert len(set(votes)) > 2


def test_dictionary_covers_words_but_not_random_keys(spark, model):
    word_coverage, key_coverage = evaluate(
        spark, model.dictionary.coverage, ["badefigohuja", "QzXwPt7KrVbq"]
    )
    assert word_coverage == 1 and key_coverage == 0


def test_scan_plan_has_no_python_udfs(spark, model, capsys):
    docs_df = documents(spark, [])
    plans = [
        physical_plan(df, capsys)
        for df in (find_candidates(docs_df), scan_secrets(docs_df, model))
    ]
    assert not re.search("Python|Pandas|Arrow|UDF", "".join(plans))
    assert collect_sorted_tuples(scan_secrets(docs_df, model)) == []


def test_training_requires_both_classes(spark, model):
    with pytest.raises(ValueError, match="both"):
        fit_secret_model(
            create_local_dataframe(spark, [finding(0)], FINDINGS_SCHEMA),
            model.dictionary,
        )
