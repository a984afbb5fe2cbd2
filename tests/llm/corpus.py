"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.session import create_local_dataframe

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yi zo ün çé".split()
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key result lines digest row node size score leaf ids tokens features _0".split()
)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    texts = [None, "", " \n\t", "Ünï 字", prose(901, 30_000), prose(902, 80)]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], prose(903, 90)),
        (None, prose(904, 70)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_local_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.rows.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
