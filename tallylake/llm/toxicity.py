"""Classify toxic text by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a
document is compressed with both, and is flagged if the toxic dictionary saves enough bytes. The
per-window threshold and the total savings required of flagged windows are calibrated on the labels.

Zstandard's built-in trainer selects frequent strings, which are the same stop words in both
classes, and their noise masks the signal from rare toxic terms. Each dictionary is therefore
trained contrastively, on byte n-grams that are frequent in its own class and rare in the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log,
    posexplode_outer,
    when,
    xxhash64,
)

from tallylake.llm.bit_filter import FILTER_BITS, broadcast_filter, might_contain
from tallylake.llm.documents import bounded_sample, text_bytes
from tallylake.operators.tasks import computed_column, streamed
from tallylake.session import materialize

GRAM_BYTES = 6
WINDOW_BYTES = 64
# Candidate thresholds for flagging a window, in bytes saved. Calibration selects one.
SAVINGS_THRESHOLDS = (1, 2, 3, 5, 8)

# To be included in a dictionary, an n-gram needs a minimum document frequency, a minimum lift over
# the other class, and a statistically significant log-likelihood ratio.
_MIN_DOCUMENTS = 3
_MIN_LIFT = 12
_MIN_LIKELIHOOD_RATIO = 12
# Cap on an n-gram's count per document, since further repeats add no evidence.
_MAX_VOTES = 4
# Smoothing term added to each document's window count, so one hit does not flag a short text.
_PRIOR_WINDOWS = 8
_CALIBRATION_BINS = 500
# Zstandard sizes its hash tables by the window and dictionary lengths, and misses a third of all
# matches if they are short. Both are therefore prefixed with padding, which also prevents a window
# from being stored uncompressed. Only every third byte of a dictionary is indexed, so words must
# be aligned to those offsets.
_PRIMER = bytes(2048)
_SEPARATOR = b"\xff" * 3
_DICTIONARY_PADDING = _SEPARATOR * 20_000
_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def densities(self) -> Column:
        """Return an array with one savings density per threshold in ``SAVINGS_THRESHOLDS``.

        A density is the square root of the smoothed mean bytes saved per window, where windows
        below the threshold contribute zero.
        """
        return computed_column(self.measurer, "array<double>", text_bytes())

    def measurer(self) -> Callable[[bytes], list[float]]:
        """Return the function that computes :meth:`densities`, for use within a single task."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)

        def compute_densities(text: bytes) -> list[float]:
            text = _normalize_text(text)
            windows = (
                _PRIMER + text[start : start + WINDOW_BYTES + GRAM_BYTES - 1]
                for start in range(0, len(text), WINDOW_BYTES)
            )
            savings = [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
            positive_savings = [n for n in savings if n > 0]
            smoothed_count = len(savings) + _PRIOR_WINDOWS
            return [
                (sum(n for n in positive_savings if n >= threshold) / smoothed_count)
                ** 0.5
                for threshold in SAVINGS_THRESHOLDS
            ]

        return compute_densities


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    saving: int
    intercept: float
    slope: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic. Null is scored as empty text."""
        density = self.dictionaries.densities()[SAVINGS_THRESHOLDS.index(self.saving)]
        return 1 / (1 + exp(-(self.intercept + self.slope * density)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 4000,
    max_grams: int = 4000,
    filter_bits: int = FILTER_BITS,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the matching documents.

    Each dictionary is trained on at most ``sample_documents`` full documents per class and holds at
    most ``max_grams`` n-grams. Calibration uses all labelled documents. Label rows with a null are
    ignored, and an ID with conflicting labels is treated as toxic. Without labels, all scores are
    below 0.5. A membership filter of size ``filter_bits`` skips compression for unlabelled texts
    and does not affect the result.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")),
        "labels",
    )
    texts = docs.select("doc_id", "text")
    dictionaries = _train_dictionaries(texts, doc_labels, sample_documents, max_grams)
    return _calibrate(
        _compute_labelled_densities(texts, doc_labels, dictionaries, filter_bits),
        dictionaries,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= 0.5``) to every row, without a shuffle.

    Texts of any length are scored in full, and null is scored as empty text. Duplicate rows get the
    same score, and empty input returns no rows. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score() < 0.5)


def _train_dictionaries(
    texts: DataFrame, doc_labels: DataFrame, sample_size: int, max_grams: int
) -> CompressionDictionaries:
    def sample_class(condition: Column) -> DataFrame:
        return bounded_sample(
            doc_labels.filter(condition), sample_size, xxhash64("doc_id")
        )

    is_toxic = col("toxic")
    sampled_labels = broadcast(sample_class(is_toxic).union(sample_class(~is_toxic)))
    examples = (
        texts.join(sampled_labels, "doc_id")
        .select("toxic", text_bytes().alias("text"))
        .distinct()
    )
    partial_counts = streamed(
        examples, _count_grams, "toxic boolean, gram long, votes long, documents long"
    )
    aggregations = [
        F.sum(when(condition, col(metric)).otherwise(0)).alias(f"{class_name}_{metric}")
        for class_name, condition in (("toxic", is_toxic), ("ordinary", ~is_toxic))
        for metric in ("votes", "documents")
    ]
    gram_counts = materialize(
        partial_counts.groupBy("gram").agg(*aggregations), "grams"
    )
    class_totals = gram_counts.agg(
        F.sum("toxic_votes"), F.sum("ordinary_votes")
    ).first()
    toxic_share = ((class_totals[0] or 0) + 1) / (
        sum(count or 0 for count in class_totals) + 2
    )
    return CompressionDictionaries(
        _select_discriminative_grams(
            gram_counts, "toxic", "ordinary", toxic_share, max_grams
        ),
        _select_discriminative_grams(
            gram_counts, "ordinary", "toxic", 1 - toxic_share, max_grams
        ),
    )


def _count_grams(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Count n-grams per document and pre-aggregate the counts by class within each batch."""
    for batch in batched(examples, 128):
        for label in {toxic for toxic, _ in batch}:
            per_doc_counts = [
                np.unique_counts(_grams(text))
                for toxic, text in batch
                if toxic == label
            ]
            grams, counts = (np.concatenate(column) for column in zip(*per_doc_counts))
            grams, inverse, doc_freqs = np.unique(
                grams, return_inverse=True, return_counts=True
            )
            counts = np.bincount(inverse, np.minimum(counts, _MAX_VOTES)).astype(
                np.int64
            )
            for row in zip(grams.tolist(), counts.tolist(), doc_freqs.tolist()):
                yield label, *row


def _select_discriminative_grams(
    gram_counts: DataFrame,
    target_class: str,
    other_class: str,
    share: float,
    limit: int,
) -> bytes:
    """Build dictionary content from the n-grams that best distinguish ``target_class``.

    ``share`` is that class's fraction of all capped n-gram counts.
    """
    target_count = col(f"{target_class}_votes")
    other_count = col(f"{other_class}_votes")

    def llr_term(observed: Column, expected_share: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / ((target_count + other_count) * expected_share)
        )

    log_likelihood_ratio = llr_term(target_count, share) + llr_term(
        other_count, 1 - share
    )
    top_grams = (
        gram_counts.filter(col(f"{target_class}_documents") >= _MIN_DOCUMENTS)
        .filter(
            (target_count / share >= _MIN_LIFT * other_count / (1 - share))
            & (log_likelihood_ratio >= _MIN_LIKELIHOOD_RATIO)
        )
        .orderBy(log_likelihood_ratio.desc(), "gram")
        .limit(limit)
        .collect()
    )
    return _build_dictionary_content(
        [row.gram.to_bytes(GRAM_BYTES, "little") for row in top_grams]
    )


def _build_dictionary_content(grams: list[bytes]) -> bytes:
    """Merge overlapping n-grams in rank order into words and stems, so each is a single match.

    N-grams that span two words are excluded because they would truncate the second word's match.
    """
    remaining = dict.fromkeys(gram for gram in grams if b" " not in gram.strip())
    segments = []
    while remaining:
        segment = next_gram = next(iter(remaining))
        while next_gram:
            del remaining[next_gram]
            head, tail = segment[: GRAM_BYTES - 1], segment[1 - GRAM_BYTES :]
            next_gram = next(
                (gram for gram in remaining if gram[:-1] == tail or gram[1:] == head),
                None,
            )
            if next_gram:
                segment = (
                    segment + next_gram[-1:]
                    if next_gram[:-1] == tail
                    else next_gram[:1] + segment
                )
        segments.append(segment + _SEPARATOR[: 3 - len(segment) % 3])
    # Put the best segments last, since the end of a dictionary is the cheapest part to reference.
    return b"".join(reversed(segments))


def _compute_labelled_densities(
    texts: DataFrame,
    doc_labels: DataFrame,
    dictionaries: CompressionDictionaries,
    filter_bits: int,
) -> DataFrame:
    """Return ``toxic`` and ``densities`` for each labelled document, without shuffling the text."""
    id_hash = xxhash64(col("doc_id").cast("string"))
    labelled_filter = broadcast_filter(doc_labels, id_hash, filter_bits)

    def make_density_fn() -> Callable[[int, bytes], list[float] | None]:
        compute_densities = dictionaries.measurer()
        bits = labelled_filter.value
        return lambda hashed_id, text: (
            compute_densities(text) if might_contain(bits, hashed_id) else None
        )

    densities = computed_column(make_density_fn, "array<double>", id_hash, text_bytes())
    return texts.select("doc_id", densities.alias("densities")).join(
        doc_labels, "doc_id"
    )


def _calibrate(
    densities_df: DataFrame, dictionaries: CompressionDictionaries
) -> ToxicityModel:
    """Fit a logistic regression to each threshold's density histogram and return the best model."""
    # With a non-outer explode, Catalyst would add a filter that compresses every text again.
    histogram = (
        densities_df.select(
            "toxic", posexplode_outer("densities").alias("choice", "density")
        )
        .groupBy(
            "choice", F.round(col("density") * _CALIBRATION_BINS).alias("bin"), "toxic"
        )
        .count()
        .collect()
    )
    fits = []
    for threshold_index, threshold in enumerate(SAVINGS_THRESHOLDS):
        bin_counts = sorted(
            row[1:] for row in histogram if row.choice == threshold_index
        )
        # Two pseudo-observations keep the curve increasing and defined when a class is missing.
        bins, labels, counts = np.array(
            [*bin_counts, (0, 0, 1), (_CALIBRATION_BINS, 1, 1)], float
        ).T
        loss, (intercept, slope) = _fit_logistic(
            bins / _CALIBRATION_BINS, labels, counts
        )
        fits.append((loss, threshold, float(intercept), float(slope)))
    return ToxicityModel(dictionaries, *min(fits)[1:])


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return the loss and weights.

    A small ridge penalty handles perfectly separable labels.
    """
    features = np.stack([np.ones_like(x), x], axis=1)
    ridge = 0.002
    weights = np.zeros(2)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (y - probs)) - ridge * weights
        )
        weights += step / max(1, np.abs(step).max() / 2)
    return float(counts @ np.logaddexp(0, (1 - 2 * y) * (features @ weights))), weights


def _normalize_text(text: bytes) -> bytes:
    """Lowercase words and pad them with two spaces, so a short word or stem can fill an n-gram."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    return b"  ".join([b"", *words, b""])


def _grams(text: bytes) -> np.ndarray:
    text = _normalize_text(text)
    count = max(len(text) - GRAM_BYTES + 1, 0)
    return np.ndarray(count, "<i8", text + bytes(8), strides=(1,)) & (
        256**GRAM_BYTES - 1
    )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # With a target length, this strategy leaves literals uncompressed, so only matches save bytes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=GRAM_BYTES,
        hash_log=17,
        window_log=18,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _DICTIONARY_PADDING + content + _SEPARATOR * 3,
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
