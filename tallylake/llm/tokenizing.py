"""Encode texts with a ``tokenizers`` definition, tokenizing each distinct word only once."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from operator import attrgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation
_PROBE_TEXT = " ".join(
    ["", _LETTERS, *_LETTERS, "The tower's\tdoor,  (à 12.5%)\r\nshut...\vit\fdid!"]
)


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def make_batch_encoder(
    definition: str, type_code: str
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes non-null texts as packed token IDs, without special tokens.

    Many tokenizers discard whitespace and encode words independently. For those, each distinct word
    in a batch is encoded once, and sequences of Latin letters are passed directly to the model. A
    probe text checks that this fast path matches the tokenizer's own output; if it does not, the
    encoder falls back to encoding full texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")
    normalization_table = {
        ord(letter): _normalize_letter(tokenizer, letter) for letter in _LETTERS
    }

    def pack_ids(id_lists: Iterable[Iterable[int]]) -> pa.Array:
        return pa.array(
            [array(type_code, ids).tobytes() for ids in id_lists], pa.binary()
        )

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        encode = partial(tokenizer.encode, add_special_tokens=False)
        return pack_ids(encode(text).ids for text in texts.to_pylist())

    def encode_normalized(words: pa.Array) -> pa.Array:
        return pack_ids(
            map(get_id, tokenize(word)) for word in words.to_numpy(zero_copy_only=False)
        )

    def encode_words(words: pa.Array) -> pa.Array:
        prefixes = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        combined_lengths = pc.add(
            pc.binary_length(prefixes), pc.binary_length(suffixes)
        )
        is_plain = pc.equal(combined_lengths, pc.binary_length(words))
        plain_words = pc.if_else(is_plain, prefixes, "").to_numpy(zero_copy_only=False)
        normalized = pa.array(
            " ".join(plain_words)
            .translate(normalization_table)
            .split(" ")[: len(plain_words)],
            pa.string(),
        )
        return pc.binary_join_element_wise(
            _map_distinct_values(normalized, encode_normalized),
            _map_distinct_values(
                pc.if_else(is_plain, suffixes, words), encode_full_texts
            ),
            b"",
        )

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _map_distinct_values(words.values, encode_words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_full_texts(probe))
        else encode_full_texts
    )


def _map_distinct_values(
    values: pa.Array, function: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    return function(dict_encoded.dictionary).take(dict_encoded.indices)


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str:
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        letter = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter
