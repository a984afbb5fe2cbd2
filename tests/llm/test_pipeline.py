from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, length, lit

import corpus_pipeline
from tallylake.session import materialize, create_local_dataframe
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    prose,
)
from tests.llm.test_toxicity import insulting
from tests.support.rows import collect_sorted_tuples, values

BANNER = "Subscribe to our newsletter"


def export(spark, folder, rows):
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    labels = [(n, int(n < 30)) for n in range(120)]
    tables = {
        "documents": docs,
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, prose(500, 15))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    rows = [
        *((n, insulting(n, 120), "forum") for n in range(30)),
        *((n, f"{BANNER}\n{prose(n, 120)}", "news") for n in range(30, 120)),
        (200, BANNER, "news"),
        (201, prose(30, 120), "mirror"),
        (202, replace_random_words(prose(31, 120), 1, 1), "mirror"),
        (203, f"{prose(203, 60)} {prose(500, 15)}", "quiz"),
        *edge_case_rows(),
    ]
    docs = export(spark, tmp_path, rows)
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        removed_ids_by_stage[name] = set(values(input_docs, "doc_id")) - set(
            values(docs, "doc_id")
        )
        if name != "packing":
            assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
            assert docs.filter(col("n_chars") != length("text")).isEmpty()
        if name == "line_dedup":
            assert docs.filter(col("text").contains(BANNER)).isEmpty()
    assert removed_ids_by_stage == {
        "toxicity": set(range(30)),
        "line_dedup": {200},
        "near_dedup": {201, 202},
        "decontamination": {203},
        "packing": set(),
    }


def test_keeps_one_intact_version_of_heavily_duplicated_article(spark, tmp_path):
    article = " \n".join(prose(seed, 50) for seed in range(600, 606))
    near_duplicate_rows = [
        (300 + n, replace_random_words(article, n, min(n, 2)), "mirror")
        for n in range(40)
    ]
    unrelated_rows = [(n, prose(n, 120), "news") for n in range(30, 40)]
    rows = [
        (n, f"{BANNER}\n{text}", source)
        for n, text, source in near_duplicate_rows + unrelated_rows
    ]
    docs = export(spark, tmp_path, rows)
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), stage.__name__)
    assert collect_sorted_tuples(docs, "doc_id", "text", "source") == [
        *unrelated_rows,
        (300, article, "mirror"),
    ]


def test_line_document_frequency_is_below_five_after_both_dedup_stages(spark, tmp_path):
    # Synthetic texts with high bigram similarity that are not near duplicates.
    shared_line = prose(700, 52)
    body = prose(701, 150)
    similar_rows = [
        (n, f"{shared_line}\n{replace_random_words(body, n, 8)} {prose(n, n + 1)}")
        for n in range(8)
    ]
    # These are near duplicates only until the boilerplate they share with other pages is removed.
    boilerplate = prose(702, 400)
    quote = prose(703, 20)
    mostly_boilerplate_rows = [
        (n, f"{boilerplate}\n{quote}\n{prose(n, 15)}") for n in range(10, 16)
    ]
    half_boilerplate_rows = [
        (n, f"{boilerplate}\n{prose(n, 400)}") for n in range(20, 26)
    ]
    null_id_rows = [(None, f"{prose(704, 200)}\n{prose(n, 2)}") for n in range(30, 36)]
    rows = similar_rows + mostly_boilerplate_rows + half_boilerplate_rows + null_id_rows
    docs = export(spark, tmp_path, rows)
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), stage.__name__)
    texts = values(docs, "text")
    assert (
        max(Counter(line for text in texts for line in set(text.split("\n"))).values())
        < 5
    )
    assert len(texts) == len(rows)


def test_each_stage_retains_expected_edge_case_rows(spark, tmp_path):
    regular_rows = [
        (n, insulting(n, 120) if n < 30 else prose(n, 120), "web") for n in range(120)
    ]
    null_id_rows = [
        (None, prose(seed, 60), source) for seed in (800, 801) for source in "ab"
    ]
    empty_text_rows = [(8000, "", "a"), (8001, None, None)] * 2
    edge_cases = (
        [(*row, None) for row in edge_case_rows()] + null_id_rows + empty_text_rows
    )
    docs = export(spark, tmp_path, regular_rows + edge_cases)
    deduplicated_rows = edge_cases[:5] + edge_cases[6:]
    is_edge_case = ~coalesce(col("doc_id") < 120, lit(False))
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        (edge_cases, edge_cases, deduplicated_rows, deduplicated_rows),
    ):
        docs = materialize(
            stage(spark, docs.withColumn("key", lit(1)), str(tmp_path)), name
        )
        assert collect_sorted_tuples(
            docs.filter(is_edge_case), "doc_id", "text", "source"
        ) == sort_rows(expected)
    first_pieces = corpus_pipeline.pack(spark, docs, str(tmp_path)).filter("start = 0")
    assert collect_sorted_tuples(
        first_pieces, "doc_id", "source"
    ) == collect_sorted_tuples(docs, "doc_id", "source")


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_pipeline_handles_empty_or_all_null_input(spark, tmp_path, rows):
    export(spark, tmp_path, rows)
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "length") == [1] * len(
        rows
    )
