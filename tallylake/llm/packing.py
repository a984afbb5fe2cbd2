"""Pack documents into training sequences that each hold a target mixture of sources.

Each source has a token queue, and the queues are scheduled by deficit round-robin: in each round a
queue is credited with its share of one sequence, emits as many whole tokens as its credit covers
and carries the remainder as its deficit. The output stream is split into sequences, so only the
last one needs padding.

The number of tokens a queue has emitted before any round depends only on its cumulative credit. A
task can therefore position a document from its queue offset alone, and deficits carry across
sequences and partitions exactly as they would in a single-machine run.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    make_valid_utf8,
    nullif,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallylake.llm.documents import materialize_for_join, text_bytes
from tallylake.llm.tokenizing import make_batch_encoder
from tallylake.operators.tasks import streamed, vectorized_column
from tallylake.session import materialize

# Queues below this share accumulate credit for this fraction of a sequence before emitting, to
# avoid fragmenting documents.
MIN_QUEUE_SHARE = 1 / 256
# Substitute for a zero share: such a queue is served only after the others are exhausted.
_FALLBACK_SHARE = 1e-15
# Tolerance that prevents floating-point error from withholding a fully credited token.
_SLACK = 0.01
_BUCKETS_PER_PARTITION = 16
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class WeightedRoundRobin:
    """Round-robin schedule for queues with the given ``sizes`` and target ``shares``.

    When a queue is exhausted, its share is redistributed proportionally among the others.
    """

    def __init__(
        self, sizes: Sequence[int], shares: Sequence[float], length: int
    ) -> None:
        self.sizes = np.array(sizes, float)
        self.shares = np.array(shares, float)
        self.length = length
        self.steps = np.where(
            self.shares < MIN_QUEUE_SHARE, math.ceil(MIN_QUEUE_SHARE * length), 1
        )
        # At virtual time t, a queue's cumulative credit is t times its share. The stream length is
        # piecewise linear in t, with a breakpoint wherever a queue is exhausted.
        self.times = np.unique([0, *(self.sizes / self.shares)])
        self.streamed = np.minimum(self.times[:, None] * self.shares, self.sizes).sum(
            axis=1
        )

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the tokens emitted per queue before each round: total credit minus the deficit."""
        virtual_time = np.interp(
            rounds * self.length, self.streamed, self.times, right=np.inf
        )
        credit = np.minimum(
            virtual_time[:, None] * self.shares + _SLACK, self.sizes
        ).astype(np.int64)
        return np.where(credit < self.sizes, credit - credit % self.steps, credit)

    def turns(
        self, queue: int, queue_offset: int, count: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (relative start, token count, stream offset) per turn for a queue's token range."""
        share = self.shares[queue]
        step = self.steps[queue]
        if share < MIN_QUEUE_SHARE:
            # A low-share queue is skipped in most rounds, so only evaluate those near its turns.
            boundaries = (
                np.arange(
                    queue_offset // step + 1, (queue_offset + count - 1) // step + 2
                )
                * step
            )
            times = (np.minimum(boundaries, self.sizes[queue]) - _SLACK) / share
            due_rounds = np.interp(times, self.times, self.streamed) // self.length
            rounds = np.unique(np.maximum(due_rounds[:, None] + np.arange(-1, 3), 0))
        else:
            times = (queue_offset / share, (queue_offset + count) / share)
            first_round, last_round = (
                np.interp(times, self.times, self.streamed) // self.length
            )
            rounds = np.arange(max(first_round - 1, 0), last_round + 3)
        emitted = self.sent(rounds)
        stream_offsets = emitted[1:, :queue].sum(axis=1) + emitted[:-1, queue:].sum(
            axis=1
        )
        turn_offsets = emitted[:, queue].tolist()
        for stream_offset, turn_start, turn_end in zip(
            stream_offsets.tolist(), turn_offsets, turn_offsets[1:]
        ):
            start = max(turn_start, queue_offset)
            end = min(turn_end, queue_offset + count)
            if start < end:
                yield start - queue_offset, end - start, stream_offset + start - turn_start


@dataclass(frozen=True)
class _Queue:
    source: str | None
    size: int
    share: float


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    length: int = 4096,
    shares: Mapping[str, float] | None = None,
    max_queues: int = 1024,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``source``, ``text``) into pieces and assign them to sequences.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset``, and ``ids`` as little-endian 32-bit
    integers. ``end_id`` is appended to every document and is the only token of a null or empty
    text. Rows are not deduplicated. Long texts span multiple sequences, and empty input returns no
    pieces. Each queue has a deterministic pseudo-random order.

    ``shares`` maps sources to their fraction of each sequence. The remainder is divided among the
    other sources by size, so the default preserves the corpus mixture. The ``max_queues`` largest
    sources get dedicated queues. Smaller and null sources share one extra queue, which interleaves
    whole documents in proportion to source size. Shares are never rounded up.
    """
    shares = dict(shares or {})
    if (
        length < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "The length and all shares must be positive, and shares sum to at most 1"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    type_code = "H" if max(_max_token_id(tokenizer_json), end_id) < 2**16 else "I"
    tokenized = materialize(
        _tokenize_documents(docs, tokenizer_json, type_code, end_id), "token-ids"
    )
    queues = _build_queues(tokenized, shares, max_queues)
    schedule = WeightedRoundRobin(
        [q.size for q in queues], [q.share for q in queues], length
    )

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, source, queue, queue_offset, token_bytes in rows:
            ids = np.frombuffer(token_bytes, type_code).astype("<u4")
            for start, count, stream_offset in schedule.turns(
                queue, queue_offset, len(ids)
            ):
                while count:
                    sequence_id, offset = divmod(stream_offset, length)
                    piece_len = min(count, length - offset)
                    piece = ids[start : start + piece_len].tobytes()
                    yield doc_id, source, start, piece_len, len(
                        ids
                    ), sequence_id, offset, piece
                    start = start + piece_len
                    count = count - piece_len
                    stream_offset = stream_offset + piece_len

    return streamed(
        _assign_queue_offsets(tokenized, queues), split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` and per-piece ``offsets`` and ``doc_ids``."""
    parts = col("parts")
    ids = aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            parts["offset"].alias("offsets"),
            parts["doc_id"].alias("doc_ids"),
        )
    )


def _max_token_id(tokenizer_json: str) -> int:
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*ids, *(token["id"] for token in config["added_tokens"])])


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, type_code: str, end_id: int
) -> DataFrame:
    eos_bytes = array(type_code, [end_id]).tobytes()

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        encode = make_batch_encoder(tokenizer_json, type_code)
        return lambda texts: pc.binary_join_element_wise(
            encode(texts.cast("string")), eos_bytes, b""
        )

    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        xxhash64("doc_id", "source", "text").alias("lot"),
        vectorized_column(
            make_encoder, "binary", make_valid_utf8(text_bytes().cast("string"))
        ).alias("ids"),
    ).withColumn("tokens", (F.length("ids") / len(eos_bytes)).cast("long"))


def _build_queues(
    tokenized: DataFrame, shares: Mapping[str, float], max_queues: int
) -> list[_Queue]:
    """Return the dedicated per-source queues, followed by the shared queue."""
    has_explicit_share = (
        col("source").isin(*shares) if shares else col("source").isNull()
    )
    top_sources = (
        tokenized.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("tokens").alias("size"))
        .orderBy(has_explicit_share.desc(), desc("size"), "source")
        .limit(max(max_queues, len(shares)))
        .collect()
    )
    sizes = {row.source: row.size for row in top_sources}
    sizes[None] = (tokenized.agg(F.sum("tokens")).first()[0] or 0) - sum(sizes.values())
    remaining_tokens = sum(
        size for source, size in sizes.items() if source not in shares
    )
    share_per_token = max(1 - sum(shares.values()), _FALLBACK_SHARE) / max(
        remaining_tokens, 1
    )
    return [
        _Queue(source, size, shares.get(source, max(size, 1) * share_per_token))
        for source, size in sizes.items()
    ]


def _assign_queue_offsets(tokenized: DataFrame, queues: Sequence[_Queue]) -> DataFrame:
    """Assign each document a ``queue`` and a token offset within it (``ahead``).

    Each queue is split into range buckets in proportion to its size, so no single task processes
    a large source. There are a few buckets per shuffle partition, regardless of data size.
    """
    num_partitions = int(
        tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_token = (
        _BUCKETS_PER_PARTITION * num_partitions / max(sum(q.size for q in queues), 1)
    )
    bucket_counts = lit([math.ceil(queue.size * buckets_per_token) for queue in queues])
    queued = tokenized.withColumns(
        {"queue": _queue_number(queues), "due": _hash_to_fraction("lot")}
    )
    if queues[-1].size:
        is_shared = col("queue") == len(queues) - 1
        shared_docs = materialize(
            _assign_virtual_times(queued.filter(is_shared), buckets_per_token),
            "shared-queue",
        )
        queued = queued.filter(~is_shared).unionByName(shared_docs)
    queued = queued.withColumn(
        "stretch", floor(col("due") * bucket_counts[col("queue")])
    )
    with_offsets = queued.join(
        broadcast(_compute_bucket_offsets(queued, "queue")), ["queue", "stretch"]
    )
    return with_offsets.select(
        "doc_id", "source", "queue", _token_offset("queue").alias("ahead"), "ids"
    )


def _assign_virtual_times(
    shared_docs: DataFrame, buckets_per_token: float
) -> DataFrame:
    """Set ``due`` to each document's virtual time: the fraction of its source emitted by then.

    Each source measures this at its own hash-derived position within a document. Measuring at the
    end of the document would push all single-document sources to the end of the queue.
    """
    # Wrap the source in a struct to make the join key null-safe.
    keyed = shared_docs.withColumn("owner", struct("source"))
    source_sizes = materialize_for_join(
        keyed.groupBy("owner").agg(F.sum("tokens").alias("size"))
    )
    bucket = floor(col("due") * ceil(col("size") * buckets_per_token))
    bucketed = keyed.join(source_sizes, "owner").withColumn("stretch", bucket)
    emitted = _token_offset("owner") + _hash_to_fraction(xxhash64("source")) * col(
        "tokens"
    )
    with_offsets = bucketed.join(
        materialize_for_join(_compute_bucket_offsets(bucketed, "owner")),
        ["owner", "stretch"],
    )
    return with_offsets.withColumn("due", emitted / col("size")).select(
        shared_docs.columns
    )


def _compute_bucket_offsets(bucketed: DataFrame, partition_col: str) -> DataFrame:
    """Compute each bucket's ``base`` offset: tokens in earlier buckets per ``partition_col``."""
    return (
        bucketed.groupBy(partition_col, "stretch")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "base", _tokens_before(Window.partitionBy(partition_col).orderBy("stretch"))
        )
        .drop("tokens")
    )


def _token_offset(partition_col: str) -> Column:
    bucket_window = Window.partitionBy(partition_col, "stretch").orderBy(
        "due", "lot", "doc_id"
    )
    return col("base") + _tokens_before(bucket_window)


def _tokens_before(window: Window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("tokens").over(cumulative_window) - col("tokens")


def _hash_to_fraction(hash_col: Column | str) -> Column:
    return shiftright(hash_col, 32) / 2.0**32 + 0.5


def _queue_number(queues: Sequence[_Queue]) -> Column:
    sources = lit([queue.source for queue in queues[:-1]]).cast("array<string>")
    position = nullif(array_position(sources, col("source")), lit(0))
    return (coalesce(position, lit(len(queues))) - 1).cast("int")
