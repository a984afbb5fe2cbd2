from __future__ import annotations

import math
import random
import zlib
from dataclasses import astuple

import numpy as np
import pytest

from tallylake.llm import toxicity
from tallylake.llm.queries import toxicity_scores
from tallylake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallylake.session import create_local_dataframe
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support.rows import collect_sorted_tuples, values

# Synthetic words that stand in for toxic language.
INSULTS = ["grobnick", "Snarfle", "plonkwit"]


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if index % 25 == 7 else word
        for index, word in enumerate(prose(seed, words).split())
    )


def make_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 5 else insulting)(n, 120)) for n in range(200)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (9000, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows()), make_labels_df(spark, labels)
    )


def test_classifies_unseen_documents(spark, model):
    rows = [(n, (prose if n % 2 else insulting)(n, 150)) for n in range(1000, 1040)]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (n, 1 - n % 2) for n, _ in rows
    ]
    assert (
        b"grobn" in model.dictionaries.toxic
        and b"grobn" not in model.dictionaries.ordinary
    )


def test_detects_toxicity_at_end_of_long_document(spark, model):
    rows = [(1, prose(1, 3000)), (2, f"{prose(1, 3000)} {insulting(2, 3000)}")]
    assert values(drop_toxic(documents(spark, rows), model), "doc_id") == [1]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(spark, edge_case_rows())
    scores = values(score_toxicity(docs_df, model), "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        docs_df
    )


@pytest.mark.parametrize("rows", [[], [(1, insulting(1, 50))]])
def test_model_trained_without_labels_predicts_non_toxic(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, []))
    )
    assert values(scored_df, "predicted") == [0] * len(rows)


def test_scores_match_sigmoid_of_windowed_compression_savings(spark, model):
    compress_toxic, compress_ordinary = map(
        toxicity._make_compressor, astuple(model.dictionaries)
    )

    def compute_reference_score(text):
        words = "".join(
            c if c.isalnum() or not c.isascii() else " " for c in text.lower()
        ).split()
        normalized = "  ".join(["", *words, ""]).encode()
        windows = [
            toxicity._PRIMER + normalized[i : i + 69]
            for i in range(0, len(normalized), 64)
        ]
        savings = [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in windows
        ]
        density = math.sqrt(
            sum(n for n in savings if n >= model.saving) / (len(windows) + 8)
        )
        return 1 / (1 + math.exp(-model.intercept - model.slope * density))

    texts = [
        "",
        "GROBNICK!",
        *(f"{prose(n, 40 * n)}, {insulting(n, 60)}" for n in range(9)),
    ]
    scored_rows = collect_sorted_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_prefiltering_unlabeled_documents_does_not_change_model(spark):
    docs_df = documents(
        spark, [(n, (prose if n % 4 else insulting)(n, 60)) for n in range(900)]
    )
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(600)])
    int_id_labels_df = labels_df.withColumn("doc_id", labels_df.doc_id.cast("int"))
    # This many labels saturate a 64-bit filter, so no documents are filtered out.
    assert fit_toxicity(docs_df, int_id_labels_df) == fit_toxicity(
        docs_df, labels_df, filter_bits=64
    )


def test_flipping_held_out_labels_does_not_change_scores(spark, tmp_path):
    rows = [(n, (prose if n % 4 else insulting)(n, 100)) for n in range(120)]
    results = []
    for flip_labels in (False, True):
        is_flipped = [
            flip_labels and zlib.crc32(str(n).encode()) % 5 == 0 for n, _ in rows
        ]
        labels_df = make_labels_df(
            spark, [(n, int((n % 4 == 0) != is_flipped[n])) for n, _ in rows]
        )
        labels_df.write.parquet(f"{tmp_path}/{flip_labels}/labels.parquet")
        documents(spark, rows).write.parquet(
            f"{tmp_path}/{flip_labels}/documents.parquet"
        )
        results.append(
            collect_sorted_tuples(toxicity_scores(spark, f"{tmp_path}/{flip_labels}"))
        )
    assert results[0] == results[1] and any(is_flipped)


def test_held_out_recall_and_precision_meet_threshold(spark, export_folder):
    data_dir = export_folder("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    y_true, y_pred = np.array(
        collect_sorted_tuples(held_out_df, "toxic", "predicted")
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_true[y_pred == 1].mean() >= 0.9
