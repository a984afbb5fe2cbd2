"""Group spelling variants using a permuterm index: the sorted rotations of all words.

Each word gets a terminator and is rotated to every position, so ``late`` produces ``late$``,
``ate$l``, ``te$la``, ``e$lat`` and ``$late``. Dropping the last letter of a rotation leaves a
prefix such as ``te$l``, and the rotations that extend it by at most one letter form its *range*.
That range contains the words that differ only in the dropped letter (``late``, ``lute``) and the
word without it (``lte``). Every substitution, insertion and deletion falls in such a range.

A range has at most one word per letter of the alphabet, plus one, so there are no hot keys. Pairs
are never enumerated: scanning a range gives each word its neighbour count and best match there.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from tallylake.llm.documents import hash128, materialize_for_join, join_results
from tallylake.operators.skew import lookup
from tallylake.operators.tasks import computed_column, streamed
from tallylake.session import materialize
from tallylake.sources.folders import repartition_small_scan

# Sequences of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# Neither byte occurs in UTF-8, so a word may contain any character.
_TERMINATOR, _ABBREVIATED = b"\xff", b"\xfe"
# Each side of a rotation is replaced by its digest at this interval, which keeps a word's index
# size linear in its length rather than quadratic.
_LETTERS_PER_DIGEST = 64
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, lowercasing only A-Z.

    Null and empty texts have no words, long texts are read in full, and duplicate rows are counted
    separately.
    """
    raw_words = explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    is_ascii = octet_length("run") == length("run")
    ascii_lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(is_ascii, lower("run")).otherwise(ascii_lowercased)
    return docs.select("doc_id", raw_words).select("doc_id", word.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
) -> DataFrame:
    """Link each distinct ``word`` to a more frequent spelling at edit distance one, if any.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences.
    ``n`` is its count, and ``n_near`` is the number of words that differ from it by one inserted,
    deleted or substituted code point. ``form`` is the most frequent of those, with ties broken by
    code point order, provided its count ``form_n`` is at least ``dominance`` times ``n``; otherwise
    both are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored. Words may have any length, and input without words
    returns no rows.
    """
    if dominance < 2:
        raise ValueError("A form must be at least twice as common as its variants")
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    frequent = word_counts.filter(
        (col("n") >= min_count) & (length("word") >= min_length)
    )
    # Assign IDs in order of preference, so the best form has the lowest ID.
    ranked = frequent.orderBy(desc("n"), "word")
    words = materialize(
        ranked.withColumn("number", monotonically_increasing_id()), "words"
    )

    best_forms = words.toDF("best_word", "best_n", "best").hint("merge")
    with_neighbours = words.join(
        _find_neighbours(words).hint("merge"), "number", "left"
    ).fillna({"n_near": 0})
    is_variant = col("best_n") >= dominance * col("n")
    links = materialize(
        with_neighbours.withColumn("best", coalesce("best", "number"))
        .join(best_forms, "best")
        .select(
            "number",
            "word",
            "n",
            "n_near",
            when(is_variant, col("best_word")).alias("form"),
            when(is_variant, col("best_n")).alias("form_n"),
            when(is_variant, col("best")).otherwise(col("number")).alias("ancestor"),
        ),
        "forms",
    )
    root_lookup = words.select(
        col("number").alias("ancestor"), col("word").alias("root")
    )
    roots = _lookup_by_ancestor(
        _resolve_roots(links.select("number", "ancestor")), root_lookup
    )
    return links.join(roots.hint("merge"), "number").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def normalize_spellings(
    docs: DataFrame, spellings: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Replace each ``word`` from ``spellings`` with its root in ``text``.

    All rows and columns are preserved. Filter the output of :func:`group_spellings` first to choose
    which variants to replace. All-caps and capitalized words keep their case. ``pattern`` must
    behave the same in Java and Python. Each text is joined only to the variants it contains, so the
    vocabulary is never broadcast.

    Null and empty texts are unchanged, long texts are rewritten in full, and duplicate rows get the
    same result. If a word has several roots, the smallest is used; null roots are ignored. Empty
    input returns no rows.
    """
    variants = spellings.filter(col("root") != col("word")).groupBy("word")
    roots = materialize_for_join(variants.agg(F.min("root").alias("root")))
    join_key = hash128(col("text"))
    doc_words = extract_word_occurrences(
        docs.select(join_key.alias("doc_id"), "text"), pattern
    ).distinct()
    replacements = (
        materialize_for_join(doc_words)
        .join(roots.hint("merge"), "word")
        .groupBy(col("doc_id").alias("key"))
        .agg(collect_list(array("word", "root")).alias("pairs"))
    )

    def replace_variants(text: str | None, pairs: list[list[str]] | None) -> str | None:
        root_by_word = dict(pairs or ())
        return (
            re.sub(pattern, lambda match: _normalize_word(match[0], root_by_word), text)
            if root_by_word
            else text
        )

    joined, result_column = join_results(
        docs, join_key, materialize_for_join(replacements).hint("merge"), "left"
    )
    text = computed_column(
        lambda: replace_variants, "string", col("text"), col(result_column)["pairs"]
    )
    return joined.withColumn("text", text).drop(result_column)


def rotations(word: str) -> Iterator[tuple[bytes, bool, bool]]:
    """Yield ``(prefix, is_whole, opens_run)`` for each range containing a rotation of ``word``.

    ``is_whole`` means the rotation equals the prefix. ``opens_run`` means the dropped letter is the
    first in a run of equal letters; deleting any other letter of that run gives the same word.
    """
    letters = [letter.encode() for letter in word]
    prefixes = list(_iter_affixes(letters, lambda affix, letter: affix + letter))
    suffixes = list(
        _iter_affixes(reversed(letters), lambda affix, letter: letter + affix)
    )[::-1]
    for pos in range(len(word) + 1):
        yield suffixes[pos] + _TERMINATOR + prefixes[pos], True, False
        if pos < len(word):
            opens_run = pos == 0 or word[pos] != word[pos - 1]
            yield suffixes[pos + 1] + _TERMINATOR + prefixes[pos], False, opens_run


def _normalize_word(word: str, root_by_word: dict[str, str]) -> str:
    root = root_by_word.get(word.translate(_ASCII_LOWER))
    if root is None:
        return word
    if word.isupper():
        return root.upper()
    return root[:1].upper() + root[1:] if word[0].isupper() else root


def _iter_affixes(
    letters: Iterable[bytes], extend: Callable[[bytes, bytes], bytes]
) -> Iterator[bytes]:
    """Yield successively longer prefixes or suffixes, hashing long ones to bound their size."""
    affix = b""
    yield affix
    for count, letter in enumerate(letters, 1):
        affix = extend(affix, letter)
        if count % _LETTERS_PER_DIGEST == 0:
            affix = (
                _ABBREVIATED
                + hashlib.blake2b(affix, digest_size=16).hexdigest().encode()
            )
        yield affix


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``n_near`` and ``best`` for each word with neighbours at edit distance one.

    ``best`` is the lowest ID among the word and its neighbours.
    """

    def emit_rotations(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (word_id, *entry) for word_id, word in rows for entry in rotations(word)
        )

    schema = "number long, prefix binary, is_whole boolean, opens_run boolean"
    index = streamed(
        repartition_small_scan(words.select("number", "word")), emit_rotations, schema
    )
    prefix_window = Window.partitionBy("prefix")
    shorter_count = count_if("is_whole").over(prefix_window)
    substitutions = F.count("*").over(prefix_window) - shorter_count - 1
    insertions = count_if("opens_run").over(prefix_window)
    deletions = when(col("opens_run"), shorter_count).otherwise(0)
    range_stats = index.select(
        "number",
        when(col("is_whole"), insertions)
        .otherwise(substitutions + deletions)
        .alias("near"),
        F.min("number").over(prefix_window).alias("best"),
    )
    return (
        range_stats.filter(col("near") > 0)
        .groupBy("number")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``ancestor`` to its root by pointer jumping until convergence.

    Counts at least double at each step in a chain of forms, so a chain has fewer than 64 links and
    converges within 7 passes.
    """
    while True:
        observation = Observation()
        next_links = _lookup_by_ancestor(
            links, links.toDF("ancestor", "further")
        ).observe(
            observation, count_if(col("ancestor") != col("further")).alias("moved")
        )
        links = materialize(
            next_links.select("number", col("further").alias("ancestor")), "roots"
        )
        if not observation.get["moved"]:
            return links


def _lookup_by_ancestor(links: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join ``lookup_df`` on ``ancestor``, handling skew when many words share an ancestor."""
    return lookup(links, lookup_df.hint("merge"), ["ancestor"], spread_by=["number"])
