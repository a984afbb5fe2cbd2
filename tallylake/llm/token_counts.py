"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word in one scan. The Viterbi pass over
these matches tracks only the best score and its token count, so it needs no lattice or
backtracking. Counts match the ``tokenizers`` library's ``Unigram`` model with a ``Metaspace``
pre-tokenizer, including its handling of ties and unknown characters.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from tallylake.llm.documents import text_bytes
from tallylake.operators.tasks import computed_column

WORD_START = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 64


class _WordCache(dict):
    """Memoize a function's results for short words, clearing the cache when it is full."""

    def __init__(self, function: Callable[[bytes], int]) -> None:
        self.function = function

    def __missing__(self, word: bytes) -> int:
        result = self.function(word)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = result
        return result


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
    consecutive unknown characters count as a single token.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load the non-special pieces of a SentencePiece model; its normalization is not applied.

        BPE models have integer scores that only encode rank. These are converted to probabilities
        using Zipf's law, giving a unigram tokenizer with the same vocabulary.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        pieces = [(model.id_to_piece(i), model.get_score(i)) for i in normal_ids]
        if all(score.is_integer() for _, score in pieces):
            ranked = enumerate(sorted(pieces, key=lambda piece: -piece[1]), 1)
            harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
            pieces = [
                (piece, -math.log(rank * harmonic_sum)) for rank, (piece, _) in ranked
            ]
        return cls(tuple(pieces), any(map(model.is_byte, ids)))

    def counter(self) -> Callable[[bytes], int]:
        """Return a function that counts the tokens in UTF-8 encoded text."""
        count_word_tokens = self._word_counter()
        marker = WORD_START.encode()
        cache = _WordCache(
            lambda word: count_word_tokens(WORD_START + word.decode(errors="replace"))
        )

        def count_text_tokens(text: bytes) -> int:
            normalized = text.replace(marker, b" ").removeprefix(b" ")
            return sum(map(cache.__getitem__, normalized.split(b" "))) if text else 0

        return count_text_tokens

    def _word_counter(self) -> Callable[[str], int]:
        automaton = ahocorasick.Automaton()
        for piece, score in self.pieces:
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        known_chars = {piece for piece, _ in self.pieces if len(piece) == 1}
        unknown_score = min(score for _, score in self.pieces) - UNKNOWN_PENALTY
        byte_fallback = self.byte_fallback

        def count_word_tokens(word: str) -> int:
            # Matches are ordered by end index, longest first; width 0 marks an unknown character.
            matches = automaton.iter(word)
            if not known_chars.issuperset(word):
                unknown_matches = [
                    (i, (0, unknown_score))
                    for i, char in enumerate(word)
                    if char not in known_chars
                ]
                matches = sorted(
                    [*matches, *unknown_matches], key=lambda match: match[0]
                )
            scores = [0.0] + [-math.inf] * len(word)
            counts = [0] * (len(word) + 1)
            unknown_end = -1
            for last_index, (width, score) in matches:
                end = last_index + 1
                start = end - (width or 1)
                score += scores[start]
                # On a tie, keep the first match, which is the path with the longest final piece.
                if score > scores[end]:
                    scores[end] = score
                    if width:
                        counts[end] = counts[start] + 1
                    else:
                        extra_tokens = (
                            len(word[last_index].encode())
                            if byte_fallback
                            else unknown_end != start
                        )
                        counts[end], unknown_end = counts[start] + extra_tokens, end
            return counts[-1]

        return count_word_tokens


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, to every row without a shuffle.

    Null and empty texts have 0 tokens, duplicate rows are counted separately, and empty input
    returns no rows. An existing ``n_tokens`` column is overwritten.
    """
    if not vocabulary.pieces:
        raise ValueError("The vocabulary has no pieces")
    return docs.withColumn(
        "n_tokens", computed_column(vocabulary.counter, "long", text_bytes())
    )
