"""Detect credentials in text, using a random forest to filter out false positives.

One regex matches every long token made of typical key characters. Others match values of any
length that are assigned to a secret keyword or used as a URL password. Most of these candidates
are words, numbers, hashes or placeholders. The forest classifies them by length, character class
transitions, dictionary coverage, document path and surrounding keywords. The trained trees are
compiled to SQL, so the whole scan runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    explode,
    expr,
    getbit,
    greatest,
    lead,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.documents import bounded_sample, join_results, row_key
from tallylake.session import materialize

CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
CONTEXT_CHARS = 40

# Keywords that typically appear next to credentials and harmless identifiers, respectively.
SECRET_WORDS = "api.?key|auth|bearer|credential|key|pass|private|pwd|secret|token"
HARMLESS_WORDS = (
    "build|checksum|commit|digest|etag|hash|id|md5|order|ref|revision|sha[0-9]*|uuid"
)
# Path fragments that typically indicate dummy values and real configuration, respectively.
SAMPLE_PATHS = "doc|example|fixture|lock|mock|readme|sample|test"
SETTINGS_PATHS = "conf|credential|deploy|env|prod|secret|setting"

_TRIGRAM_BITSET_WORDS = 36**3 // 64

_URL_USER = r"://[^\s:/]*+:"
_OPERATOR = r"""["']?[ \t]*+(?::=|=>|[:=])"""
# Match an identifier only from its start, and search it for a secret keyword only if it is an
# assignment target. It is scanned at most three times, however often it repeats a keyword.
_SECRET_NAME = rf"(?<![\w-])(?=[\w-]++{_OPERATOR})(?>[\w-]*?(?i:{SECRET_WORDS}))[\w-]*+"
_ASSIGNMENT = rf"""{_SECRET_NAME}{_OPERATOR}[ \t]*+["']?"""
_QUOTED_VALUE = r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
_UNQUOTED_VALUE = r"""(?<!["'])[^\s"']\S*(?<![.,;"'])|(?<=["'])[^\s"']++"""
# In each rule, group 1 captures the prefix and group 2 captures the candidate.
_TOKEN_RULE = f"()({CANDIDATE_PATTERN})"
_ASSIGNMENT_RULE = rf"({_ASSIGNMENT})({_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
_URL_PASSWORD_RULE = rf"({_URL_USER})([^\s/]+(?=@))"


@dataclass(frozen=True)
class TrigramDictionary:
    """Bitset of the letter trigrams found in common words, indexed by their base-36 value."""

    bits: tuple[int, ...]

    def coverage(self, text: Column) -> Column:
        """Return the fraction of trigrams in ``text`` that are in the dictionary."""
        bits = expr(f"array({', '.join(f'{word}L' for word in self.bits)})")
        known = F.filter(
            _trigrams(text), lambda n: getbit(bits[shiftright(n, 6)], n % 64) == 1
        )
        return size(known) / greatest(F.length(text) - 2, lit(1))


@dataclass(frozen=True)
class SecretModel:
    dictionary: TrigramDictionary
    trees: tuple[str, ...]

    def scored(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify each candidate as a secret."""
        # Explode a single-element array so the features are not inlined into every branch.
        features_df = candidates.withColumn(
            "features", explode(array(_build_features(self.dictionary)))
        )
        votes = expr(
            f"aggregate(array({', '.join(self.trees)}), 0D, (sum, vote) -> sum + vote)"
        )
        return features_df.withColumn("score", votes / len(self.trees)).drop("features")


def build_corpus_dictionary(
    docs: DataFrame, min_share: float = 1e-6, min_count: int = 3
) -> TrigramDictionary:
    """Build a dictionary from words in any language with a frequency of at least ``min_share``."""
    words = explode(regexp_extract_all(lower("text"), lit("[a-z]{3,}"), 0))
    counts = materialize(
        docs.select(words.alias("word")).groupBy("word").count(), "words"
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    common_words = counts.filter(col("count") >= max(min_share * total, min_count))
    bitset_df = (
        common_words.select(explode(_trigrams(col("word"))).alias("n"))
        .groupBy(shiftright("n", 6))
        .agg(expr("bit_or(shiftleft(1L, n % 64))"))
    )
    bits = dict(bitset_df.collect())
    return TrigramDictionary(
        tuple(bits.get(i, 0) for i in range(_TRIGRAM_BITSET_WORDS))
    )


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return every token or value that could be a credential, with its row's ``key`` and ``path``.

    Each ``candidate`` has a zero-based character offset ``start``, and ``before`` and ``after``
    context that stops at the adjacent candidate of the same rule. If a value contains a token, both
    are candidates. Null and empty texts have no candidates, long texts are scanned in full in
    linear time, and exact duplicate rows are reported once. Empty input returns no rows.
    """
    texts = docs.select(
        row_key().alias("key"), col(path_column).cast("string").alias("path"), "text"
    )
    assigned_values, url_passwords = (
        _find_matches(texts.filter(col("text").rlike(rule)), rule)
        for rule in (_ASSIGNMENT_RULE, _URL_PASSWORD_RULE)
    )
    values = assigned_values.union(url_passwords).filter(
        ~col("candidate").rlike(rf"\A{CANDIDATE_PATTERN}\z")
    )
    return _find_matches(texts, _TOKEN_RULE).union(values)


def fit_secret_model(
    findings: DataFrame,
    dictionary: TrigramDictionary,
    *,
    sample_rows: int = 20_000,
    trees: int = 25,
    depth: int = 8,
) -> SecretModel:
    """Train a random forest on at most ``sample_rows`` labelled ``findings``, sampled by hash.

    ``findings`` must have ``candidate``, ``before``, ``after``, ``path`` and ``is_secret`` columns.
    Rows with a null candidate or label are ignored. Raises ``ValueError`` unless both classes are
    present.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = findings.select(columns).dropna(subset=["candidate", "is_secret"])
    sample = bounded_sample(
        materialize(labelled, "findings"), sample_rows, xxhash64(*columns)
    )
    training_df = materialize(sample, "examples").select(
        array_to_vector(_build_features(dictionary)).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    if training_df.select("label").distinct().count() < 2:
        raise ValueError("The findings must include both secrets and false positives")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0).fit(
        training_df
    )
    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretModel(dictionary, tuple(map(_tree_to_sql, tree_lines)))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Find candidates that score at least ``threshold`` and merge overlapping ones into spans.

    Returns each span's ``doc_id``, ``start``, ``length``, highest ``score`` and ``sha256``, but not
    its text. A null path is treated as empty. See :func:`find_candidates` for other edge cases.
    """
    start = col("start")
    end = col("start") + F.length("candidate")
    doc_window = Window.partitionBy("key", "path").orderBy("start", "candidate")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    non_overlapping_text = substr("candidate", col("overlap").cast("int") + 1).alias(
        "text"
    )
    parts = sort_array(collect_list(struct(end.alias("end"), non_overlapping_text)))
    return (
        _detect_secrets(docs, model, threshold, path_column)
        .withColumn("overlap", greatest(prev_max_end - start, lit(0)))
        .withColumn(
            "span_start", F.max(when(col("overlap") == 0, start)).over(running_window)
        )
        .groupBy("key", "path", "span_start")
        .agg(F.max("score").alias("score"), array_join(parts["text"], "").alias("text"))
        .select(
            "key.doc_id",
            col("span_start").alias("start"),
            F.length("text").cast("long").alias("length"),
            "score",
            sha2("text", 256).alias("sha256"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    mask: str = "[SECRET]",
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return all rows, with each detected secret masked throughout that row's ``text``."""
    secrets = _detect_secrets(docs, model, threshold, path_column)
    secrets_by_key = secrets.groupBy("key").agg(
        collect_set("candidate").alias("values")
    )
    joined, result_column = join_results(docs, row_key(), secrets_by_key, "left")

    def redact_segment(gap: Column, candidate: Column) -> Column:
        replacement = when(
            array_contains(col(result_column)["values"], candidate), mask
        ).otherwise(candidate)
        return concat_ws("", gap, replacement)

    # Mask whole values before any tokens they may contain.
    for rule in (_ASSIGNMENT_RULE, _URL_PASSWORD_RULE, _TOKEN_RULE):
        masked = array_join(zip_with(*_split_by_rule(rule), redact_segment), "")
        text = when(col(result_column).isNull(), col("text")).otherwise(masked)
        joined = joined.withColumn("text", text)
    return joined.drop(result_column)


def _split_by_rule(rule: str) -> tuple[Column, Column]:
    """Split ``text`` into two arrays: the gaps around a rule's candidates, and the candidates."""
    gaps = split("text", rule)
    candidates = regexp_extract_all("text", lit(rule), 2)
    if rule == _TOKEN_RULE:
        return gaps, candidates
    prefixes = regexp_extract_all("text", lit(rule), 1)
    return (
        zip_with(gaps, prefixes, lambda gap, prefix: concat_ws("", gap, prefix)),
        candidates,
    )


def _find_matches(texts: DataFrame, rule: str) -> DataFrame:
    gaps, candidates = _split_by_rule(rule)
    pairs = arrays_zip(gaps.alias("gap"), candidates.alias("run"))
    parts = texts.select("key", "path", posexplode(pairs).alias("number", "part"))
    gap = col("part.gap")
    candidate = col("part.run")
    context_df = parts.filter(candidate.isNotNull() | (col("number") > 0)).select(
        "key",
        "path",
        "number",
        candidate.alias("candidate"),
        F.length(gap).alias("skipped"),
        right(gap, lit(CONTEXT_CHARS)).alias("before"),
        left(gap, lit(CONTEXT_CHARS)).alias("opening"),
    )
    doc_window = Window.partitionBy("key", "path").orderBy("number")
    end = F.sum(col("skipped") + F.length("candidate")).over(doc_window)
    return (
        context_df.distinct()
        .withColumns(
            {
                "start": end - F.length("candidate"),
                "after": lead("opening").over(doc_window),
            }
        )
        .filter(col("candidate").isNotNull())
        .select("key", "path", "start", "candidate", "before", "after")
    )


def _detect_secrets(
    docs: DataFrame, model: SecretModel, threshold: float, path_column: str
) -> DataFrame:
    candidates = materialize(find_candidates(docs, path_column), "secret-candidates")
    return model.scored(candidates).filter(col("score") >= threshold)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a decision tree's ``toDebugString`` to nested SQL conditions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _trigrams(text: Column) -> Column:
    trigrams = regexp_extract_all(lower(text), lit("(?=([a-z]{3}))"), 1)
    return transform(trigrams, lambda trigram: conv(trigram, 36, 10).cast("int"))


def _build_features(dictionary: TrigramDictionary) -> Column:
    candidate = col("candidate")
    length = greatest(F.length("candidate"), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def has_match(column: str, pattern: str) -> Column:
        return coalesce(col(column), lit("")).rlike(f"(?i){pattern}")

    features = [
        length,
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[-_/]"),
        match_ratio(r"(.)(?=\1)"),
        size(array_distinct(split(candidate, ""))),
        dictionary.coverage(candidate),
        has_match("path", SAMPLE_PATHS),
        has_match("path", SETTINGS_PATHS),
        has_match("before", rf"(({SECRET_WORDS})\w*\W{{0,6}}(is )?|{_URL_USER})\z"),
        has_match("before", rf"(\b|_)({HARMLESS_WORDS})\W{{0,6}}(is )?\z"),
        has_match("before", r"[:=]\s*[\"']?\z"),
        has_match("after", r"^[\"']"),
        has_match("after", rf"^\W{{0,6}}(\w+ ){{0,3}}({SECRET_WORDS})"),
    ]
    return array(*(feature.cast("double") for feature in features))
