from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallylake.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_boilerplate_lines,
)
from tallylake.llm.queries import boilerplate_line_removal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    prose,
)
from tests.support.rows import collect_sorted_tuples, values

NAMES = "ana bo cy di ed flo gus hal".split()
VERSION_PRESERVING_TREE = TemplateTreeConfig(version_similarity=2 / 3)


def page(n: int) -> list[str]:
    return [
        "Accept  all cookies",
        prose(n, 40),
        "",
        f"Posted by {NAMES[n]} in {NAMES[-n]}ville and filed under general news",
        f"Page {n} of {n + 20} at https://example.org/{NAMES[n]}",
        f"{n} {n * n} {n + 7}",
        "Only four pages say this" if n < 4 else prose(n + 10, 5),
    ]


@pytest.mark.parametrize("leaf_bytes", [1 << 20, 700, 0])
def test_drops_only_template_lines_regardless_of_leaf_size(spark, leaf_bytes):
    pages = [(n, "\n".join(page(n))) for n in range(8)]
    duplicates = [(n, f"{prose(99, 20)}\n{prose(98, 20)}") for n in range(100, 110)]
    docs = documents(spark, pages + duplicates + edge_case_rows())
    cleaned_df = drop_recurring_lines(docs, leaf_bytes=leaf_bytes)
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_dropped"
    ) == sort_rows(
        [
            (n, "\n".join(page(n)[line_index] for line_index in (1, 2, 5, 6)), 3)
            for n in range(8)
        ]
        + [(*row, 0) for row in duplicates + edge_case_rows()]
    )


def remove_template_lines_locally(texts):
    """Remove template lines from each text without Spark, using the default tree settings."""

    def mask_variables(line):
        tokens = tuple("<*>" if re.search("[0-9@]|://", t) else t for t in line.split())
        return tuple(line.split()) if set(tokens) == {"<*>"} else tokens

    def get_field_keys(tokens):
        return [(len(tokens), tokens[:2], *field) for field in enumerate(tokens)]

    text_line_pairs = {
        (text, mask_variables(line))
        for text in texts
        for line in text.split("\n")
        if line.split()
    }
    field_counts = Counter(
        field for _, tokens in text_line_pairs for field in get_field_keys(tokens)
    )
    templates = {}
    for _, tokens in text_line_pairs:
        frequencies = [field_counts[field] for field in get_field_keys(tokens)]
        support = sorted(frequencies)[len(frequencies) * 3 // 10]
        if support >= 5:
            templates[tokens] = tuple(
                t if 2 * n > support else "<*>" for t, n in zip(tokens, frequencies)
            )
    text_template_pairs = {
        (text, templates[tokens])
        for text, tokens in text_line_pairs
        if tokens in templates
    }
    doc_frequency = Counter(template for _, template in text_template_pairs)
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if doc_frequency[templates.get(mask_variables(line))] < 5
        )
        for text in texts
    ]


@pytest.mark.parametrize("leaf_bytes", [1 << 20, 0])
def test_matches_reference_implementation_on_random_lines(spark, leaf_bytes):
    rng = random.Random(4)
    words = [*"aaaaaaaabbcdefgh", "7", "x9", "m@n"]

    def make_random_line():
        return " ".join(rng.choices(words, k=rng.randint(0, 6)))

    texts = ["\n".join(make_random_line() for _ in range(8)) for _ in range(150)] * 2
    cleaned_df = drop_recurring_lines(
        documents(spark, enumerate(texts)), leaf_bytes=leaf_bytes
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == list(
        enumerate(remove_template_lines_locally(texts))
    )


def test_variable_fields_become_wildcards(spark):
    docs = documents(spark, [(n, "\n".join(page(n))) for n in range(8)])
    assert collect_sorted_tuples(
        find_boilerplate_lines(docs).select("template", "documents").distinct()
    ) == [
        ("Accept all cookies", 8),
        ("Page <*> of <*> at <*>", 8),
        ("Posted by <*> in <*> and filed under general news", 8),
    ]


def test_keeps_line_repeated_within_one_document(spark):
    docs = documents(spark, [(1, "the same old line\n" * 50), (2, None)])
    assert collect_sorted_tuples(
        drop_recurring_lines(docs), "n_lines", "n_dropped"
    ) == [(0, 0), (51, 0)]


@pytest.mark.parametrize("count", [6, 1500])
def test_drops_banner_but_keeps_paragraphs_of_article_versions(spark, count):
    article = " \n".join(prose(seed, 40) for seed in range(50, 56))
    versions = [(100 + n, replace_random_words(article, n, 3)) for n in range(count)]
    unrelated_rows = [(n, prose(n, 30)) for n in range(4)]
    rows_with_banner = [
        (n, f"Accept all cookies\n{text}") for n, text in versions + unrelated_rows
    ]
    docs = documents(spark, rows_with_banner + edge_case_rows())
    cleaned_df = drop_recurring_lines(docs, VERSION_PRESERVING_TREE)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == sort_rows(
        versions + unrelated_rows + edge_case_rows()
    )
    assert max(values(drop_recurring_lines(docs), "n_dropped")) > 1


def test_half_boilerplate_pages_are_not_treated_as_versions(spark):
    boilerplate = "\n".join(prose(seed, 10) for seed in range(50, 60))
    docs = documents(spark, [(n, f"{boilerplate}\n{prose(n, 100)}") for n in range(5)])
    cleaned_df = drop_recurring_lines(docs, VERSION_PRESERVING_TREE)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (n, prose(n, 100)) for n in range(5)
    ]


@pytest.mark.parametrize("tree", [TemplateTreeConfig(), VERSION_PRESERVING_TREE])
def test_empty_input_returns_no_rows(spark, tree):
    assert collect_sorted_tuples(drop_recurring_lines(documents(spark, []), tree)) == []


def test_drops_all_recurring_lines_from_export_with_few_false_positives(
    spark, export_folder
):
    folder = export_folder("sf0.01")
    texts_by_line = defaultdict(set)
    for text in values(spark.read.parquet(f"{folder}/documents.parquet"), "text"):
        for line in filter(str.split, text.split("\n")):
            texts_by_line[line].add(text)
    retained_lines = {
        line
        for text in values(boilerplate_line_removal(spark, folder), "text")
        for line in text.split("\n")
    }
    recurring_lines = {line for line, texts in texts_by_line.items() if len(texts) >= 5}
    assert recurring_lines and not recurring_lines & retained_lines
    assert len(texts_by_line.keys() - recurring_lines - retained_lines) < 0.01 * len(
        texts_by_line
    )
