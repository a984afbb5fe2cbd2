"""Remove boilerplate lines by mining templates with a fixed-depth parse tree.

The tree follows the Drain log parser (He et al., 2017): after numbers and addresses are masked, a
line is routed by its token count and then by its leading tokens. Within a leaf, a field is treated
as variable if its value is much less frequent than the other tokens in its line. A line is dropped
if its template occurs in enough documents.

Drain merges lines one at a time, so its templates depend on input order. Counting values per field
is order-independent, so a leaf of any size can be split across tasks with the same result.

Paragraphs also recur when an article is mirrored with small edits. If near duplicates are removed
downstream, those versions can be counted as one document so that one of them is kept intact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallylake.llm.documents import (
    hash128,
    materialize_for_join,
    join_results,
    text_bytes,
    unique_column_name,
)
from tallylake.llm.near_duplicates import (
    SimilarityConfig,
    fast_sketch,
    cluster_near_duplicates,
    find_singleton_texts,
)
from tallylake.llm.settings import releasing_shuffles
from tallylake.operators.tasks import computed_column, transform_groups, streamed
from tallylake.session import materialize

WILDCARD = "<*>"

# Tokens treated as variable in any position: those containing a digit, email addresses and URLs.
_VARIABLE = re.compile(rb"[0-9@]|://")
_VARIABLE_HINT_BYTES = b"0123456789@/"
_ROW_OVERHEAD = 100
_LINES_SCHEMA = "leaf long, high long, low long, line int, pattern binary"
# Compare texts by word bigrams, which are less sensitive to small edits than longer shingles.
_BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)
_SKETCH_LONGS = 4


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree structure and template detection thresholds.

    The tree has one level for the token count and one for each of the ``leading_tokens``.
    ``similarity`` is the minimum fraction of a line's tokens that must be frequent in its leaf. A
    template is recurring if it appears in at least ``min_documents`` distinct texts, so exact
    duplicates of a document do not turn its lines into boilerplate.

    ``version_similarity`` extends this to edited copies: among the texts containing a template,
    those sharing roughly that fraction of their bigrams with the representative text count as one.

    ``merged_at`` is the similarity config used for downstream near-duplicate removal. When set,
    texts in the same cluster (looked up by ``doc_id``) count as one, so no template remains in
    ``min_documents`` or more deduplicated texts. It cannot be combined with ``version_similarity``.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    version_similarity: float | None = None
    merged_at: SimilarityConfig | None = None

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError("Expected a similarity in (0, 1] and at least 2 documents")
        if self.version_similarity is not None and not 0 < self.version_similarity <= 1:
            raise ValueError("The similarity of versions must be in (0, 1]")
        if self.version_similarity is not None and self.merged_at is not None:
            raise ValueError(
                "Versions are told either by version_similarity or by merged_at"
            )

    def parse(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield the leaf id, line number and masked tokens of each non-blank line."""
        wildcard = WILDCARD.encode()
        for line_no, line in enumerate(text.split(b"\n")):
            tokens = line.split()
            if len(line.translate(None, _VARIABLE_HINT_BYTES)) < len(line):
                masked = [
                    wildcard if _VARIABLE.search(token) else token for token in tokens
                ]
                # Skip masking if every token is variable (e.g. a table row): there is no template.
                tokens = masked if masked.count(wildcard) < len(masked) else tokens
            if tokens:
                path = b" ".join(tokens[: self.leading_tokens])
                yield xxhash.xxh3_64_intdigest(
                    path, len(tokens)
                ) >> 1, line_no, b" ".join(tokens)

    def templates(self, lines: DataFrame) -> DataFrame:
        """Derive a template from each ``pattern`` whose ``counts`` show enough frequent tokens."""
        required = ceil(
            size("counts") * lit(self.similarity).cast("decimal(9,8)")
        ).cast("int")
        support = element_at(sort_array("counts", asc=False), required)

        def mask_rare_token(token: Column, count: Column) -> Column:
            return when(count * 2 > col("support"), token).otherwise(WILDCARD)

        template = array_join(zip_with(_tokens(), "counts", mask_rare_token), " ")
        return (
            # Explode a single-element array so the sort is not re-evaluated for every token.
            lines.withColumn("support", explode(array(support)))
            .filter(col("support") >= self.min_documents)
            .select("high", "low", "line", template.alias("template"))
        )


def find_boilerplate_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    leaf_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the lines to drop: text ``key``, zero-based ``line``, ``template`` and ``documents``.

    A leaf of up to ``leaf_bytes`` is counted in one task; larger ones use distributed aggregation.
    """
    texts = docs.select(text_bytes().alias("text")).withColumn(
        "key", hash128(col("text"))
    )

    def parse_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for high, low, text in rows:
            for leaf, line_no, pattern in tree.parse(text):
                yield leaf, high, low, line_no, pattern

    def estimate_line_sizes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            yield from (
                (leaf, len(pattern) + _ROW_OVERHEAD)
                for leaf, _, pattern in tree.parse(text)
            )

    line_sizes = streamed(
        texts.select("text"), estimate_line_sizes, "leaf long, size long"
    )
    leaves = line_sizes.groupBy("leaf").agg(F.sum("size").alias("size"))
    large_leaves = materialize(
        leaves.filter(col("size") > leaf_bytes).select("leaf"), "large-leaves"
    )
    lines = streamed(
        texts.select("key.high", "key.low", "text"), parse_lines, _LINES_SCHEMA
    )
    if large_leaves.isEmpty():
        token_counts = _count_tokens_locally(lines, tree.min_documents)
    else:
        token_counts = _count_tokens_locally(
            lines.join(large_leaves, "leaf", "left_anti"), tree.min_documents
        )
        large_leaf_lines = materialize(
            lines.join(large_leaves, "leaf", "left_semi"), "crowded-lines"
        )
        token_counts = token_counts.unionByName(
            _count_tokens_distributed(large_leaf_lines)
        )

    line_templates = materialize(tree.templates(token_counts), "templates")
    key = struct("high", "low").alias("key")
    occurrences = line_templates.select("template", key).distinct()
    lines = line_templates.select(key, "line", "template")
    if tree.version_similarity is None:
        doc_counts = occurrences.groupBy("template").agg(
            F.count("*").alias("documents")
        )
    else:
        doc_counts = _count_unrelated_documents(
            occurrences, texts, tree.version_similarity
        )
    recurring = materialize_for_join(
        doc_counts.filter(col("documents") >= tree.min_documents)
    )
    if tree.merged_at is not None:
        lines = materialize(
            lines.join(recurring, "template", "left_semi"), "frequent-lines"
        )
        exempt_templates = _find_exempt_templates(docs, lines, tree)
        recurring = materialize_for_join(
            recurring.join(exempt_templates, "template", "left_anti")
        )
    return lines.join(recurring, "template").select(
        "key", "line", "template", "documents"
    )


@releasing_shuffles
def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    leaf_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove recurring lines from every row's ``text``, and add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Retained lines are unchanged, and blank lines are always retained.
    A null text stays null and has no lines. Duplicate rows get the same result, and ids are used
    only with ``merged_at``. Existing ``n_lines`` and ``n_dropped`` columns are overwritten; other
    columns are preserved. Texts and lines are never truncated, and empty input returns no rows.
    """
    return _drop_lines(docs, find_boilerplate_lines(docs, tree, leaf_bytes=leaf_bytes))


def _drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    drops_per_text = materialize(
        lines_to_drop.groupBy("key").agg(collect_set("line").alias("lines")), "drops"
    )
    # The per-text table grows with the corpus, so use a sort-merge join regardless of its size.
    joined, result_col = join_results(
        docs, hash128(text_bytes()), drops_per_text.hint("merge"), "left"
    )
    lines_col = unique_column_name(joined, "lines")
    lines = col(lines_col)
    drop_indices = col(result_col)["lines"]
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    cleaned = array_join(transform(keep_indices, lambda i: lines[i]), "\n")
    output_columns = {
        "text": coalesce(cleaned, col("text")),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_dropped": coalesce(array_size(drop_indices), lit(0)).cast("long"),
    }
    # Explode a single-element array so a downstream filter does not re-split the text per line.
    joined = joined.withColumn(lines_col, explode(array(split("text", "\n"))))
    return joined.withColumns(output_columns).drop(result_col, lines_col)


def _find_exempt_templates(
    docs: DataFrame, lines: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the templates that fall below ``min_documents`` after near-duplicate removal.

    Ordinary boilerplate occurs in enough singleton texts to be identified from sketches alone. It
    is removed first so that banners cannot obscure near duplicates. Only texts containing the
    remaining templates are clustered, with known boilerplate stripped. Dropping lines changes the
    clusters, so this repeats until no more templates are removed.
    """
    is_recurring = col("documents") >= tree.min_documents
    candidates = materialize(lines.select("template", "key").distinct(), "holdings")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        hash128(text_bytes()).alias("key"),
        "text",
    )
    texts = materialize(
        texts.join(candidates.hint("merge"), "key", "left_semi"), "holders"
    )
    singleton_occurrences = candidates.join(
        find_singleton_texts(texts, tree.merged_at), "key"
    )
    doc_counts = singleton_occurrences.groupBy("template").agg(
        F.count("*").alias("documents")
    )
    boilerplate = materialize_for_join(doc_counts.filter(is_recurring))
    remaining_texts = None
    while not (
        candidates := materialize(
            candidates.join(boilerplate, "template", "left_anti"), "spared"
        )
    ).isEmpty():
        if remaining_texts is None:
            remaining_texts = materialize(
                texts.join(candidates, "key", "left_semi"), "versions"
            )
            lines = materialize(
                lines.join(candidates, "key", "left_semi"), "version-lines"
            )
        lines_to_drop = lines.join(candidates, ["template", "key"], "left_anti")
        cleaned = _drop_lines(
            remaining_texts.join(candidates, "key", "left_semi"), lines_to_drop
        )
        doc_counts = _count_deduplicated_documents(
            candidates, materialize(cleaned, "cleaned"), tree.merged_at
        )
        boilerplate = materialize_for_join(doc_counts.filter(is_recurring))
        if boilerplate.isEmpty():
            break
    return candidates.select("template").distinct()


def _count_deduplicated_documents(
    occurrences: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count ``documents`` per template, treating each near-duplicate cluster as one.

    Texts with a null id, or sharing the retained id, all survive deduplication and each count.
    """
    clusters = (
        cluster_near_duplicates(texts, similarity)
        .select("doc_id", "component_id")
        .distinct()
    )
    is_retained = col("doc_id").eqNullSafe(col("component_id"))
    members = (
        texts.join(materialize_for_join(clusters), "doc_id", "left")
        .select("key", "component_id", is_retained.cast("long").alias("kept"))
        .distinct()
    )
    clustered = materialize(
        occurrences.join(materialize_for_join(members), "key"), "classed-holdings"
    )
    retained_count = greatest(F.sum("kept"), lit(1)).alias("survivors")
    per_cluster = clustered.groupBy("template", "component_id").agg(retained_count)
    return per_cluster.groupBy("template").agg(F.sum("survivors").alias("documents"))


def _count_unrelated_documents(
    occurrences: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Count ``documents`` per template, treating versions of its representative text as one.

    The representative is the text with the most templates, i.e. the least edited version. Each text
    is compared only with it, so the cost is linear in the number of versions. Templates that occur
    only in versions of the representative are omitted.
    """
    sketch = computed_column(lambda: _bit_sketch, "array<long>", col("text"))
    sketches = materialize_for_join(
        texts.select("key", sketch.alias("sketch")).dropDuplicates(["key"])
    )
    occurrences = materialize(occurrences, "holdings")
    profiles = (
        occurrences.groupBy("key")
        .agg(F.count("*").alias("templates"))
        .join(sketches, "key")
    )
    profiled = materialize(
        occurrences.join(materialize_for_join(profiles), "key"), "profiled-holdings"
    )
    representatives = profiled.groupBy("template").agg(
        F.max(struct("templates", "key", "sketch"))["sketch"].alias("typical")
    )
    text_sketch = col("sketch")
    reference_sketch = col("typical")
    hamming_distance = sum(
        bit_count(text_sketch[i].bitwiseXOR(reference_sketch[i]))
        for i in range(_SKETCH_LONGS)
    )
    # Half of the bins in which two sketches differ have the same bit by chance.
    is_unrelated = hamming_distance > (1 - similarity) * 64 * _SKETCH_LONGS / 2
    unrelated = (
        profiled.join(materialize_for_join(representatives), "template")
        .filter(is_unrelated)
        .select("template")
    )
    # Spark does not split a skewed join if the same stage then groups by the join key.
    unrelated = materialize(unrelated, "unrelated-holders")
    return unrelated.groupBy("template").agg((F.count("*") + 1).alias("documents"))


def _bit_sketch(text: bytes) -> np.ndarray | None:
    """Pack the lowest bit of each similarity sketch bin; return None if the text has no words."""
    bigrams = _BIGRAM_SIMILARITY.hashed_set(text)
    if not len(bigrams):
        return None
    return np.packbits(fast_sketch(bigrams, 64 * _SKETCH_LONGS) % 2 == 1).view(np.int64)


def _tokens() -> Column:
    return split(col("pattern").cast("string"), " ")


def _count_tokens_locally(lines: DataFrame, min_documents: int) -> DataFrame:
    """Add ``counts`` to each line: the frequency of each token at its position within the leaf."""

    def count_leaf_tokens(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        leaf_rows = set(rows)
        occurrences = {(high, low, pattern) for high, low, _, pattern in leaf_rows}
        doc_counts = Counter(pattern for _, _, pattern in occurrences)
        field_counts = Counter()
        for pattern, doc_count in doc_counts.items():
            for field in enumerate(pattern.split()):
                field_counts[field] += doc_count
        counts = {
            pattern: [field_counts[field] for field in enumerate(pattern.split())]
            for pattern in doc_counts
        }
        return ((*row, counts[row[3]]) for row in leaf_rows)

    leaf_size = F.count("*").over(Window.partitionBy("leaf"))
    eligible_lines = lines.withColumn("size", leaf_size).filter(
        col("size") >= min_documents
    )
    schema = "high long, low long, line int, pattern binary, counts array<long>"
    return transform_groups(
        eligible_lines.drop("size"), ["leaf"], count_leaf_tokens, schema
    )


def _count_tokens_distributed(lines: DataFrame) -> DataFrame:
    """Count tokens like :func:`_count_tokens_locally`, without loading a leaf into one task."""
    lines = lines.withColumn("variant", hash128(col("pattern")))
    tokens = (
        lines.groupBy("leaf", "variant", "pattern")
        .agg(count_distinct("high", "low").alias("weight"))
        .select(
            "leaf", "variant", "weight", posexplode(_tokens()).alias("field", "token")
        )
    )
    field_counts = tokens.groupBy("leaf", "field", "token").agg(
        F.sum("weight").alias("count")
    )
    counts = materialize_for_join(
        tokens.join(materialize_for_join(field_counts), ["leaf", "field", "token"])
        .groupBy("variant")
        .agg(
            sort_array(collect_list(struct("field", "count")))["count"].alias("counts")
        )
    )
    lines_with_counts = lines.distinct().join(counts, "variant")
    return lines_with_counts.select("high", "low", "line", "pattern", "counts")
