"""Tokenize documents using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus repeat. When the tokenizer is known to split at word boundaries, each task caches the token
ids of distinct words and assembles documents from the cache. The output is identical to encoding each full text.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import count, repeat
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripmart.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    iter_text_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_IDS = 2_000_000

# Normalizer and pre-tokenizer steps that never operate across word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PIPELINES = [
    [_BYTE_LEVEL],
    [*_NORMALIZERS, _SPLIT_WORDS, {**_BYTE_LEVEL, "use_regex": False}],
]
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Vocabulary(NamedTuple):
    """A tokenizer's JSON definition, end-of-document token id, vocabulary size and word delimiter bytes."""

    definition: str
    end_id: int
    size: int
    word_ends: bytes


def load_vocabulary(
    file_name: str, end_id: int, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). The result is serialized with the tasks."""
    definition = Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    return Vocabulary(
        definition, end_id, vocab_size, _get_word_delimiters(json.loads(definition))
    )


def tokenize(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode (doc_id, non-null text) rows as doc_id and ``ids``: little-endian 32-bit token ids ending in ``end_id``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode_batches(batches, vocabulary):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": to_binary_array(token_ids, offsets)}
            )

    return texts.mapInArrow(encode_partition, "doc_id long, ids binary")


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, flattened token ids and offsets for each slice of the input batches. Runs inside a task."""
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(vocabulary)
        row_offset = 0
        for texts in iter_text_batches(batch["text"]):
            yield batch["doc_id"].slice(row_offset, len(texts)), *encoder.encode(texts)
            row_offset += len(texts)


class TextEncoder:
    """Encodes texts using a bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary, self._model = vocabulary, self._tokenizer.model
        self._prepared = (
            [self._prepare(chr(code)) for code in range(256)]
            if vocabulary.word_ends
            else []
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data, self._vocabulary.word_ends)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        slots = self._slots_of(
            words.dictionary.view(pa.string()).to_numpy(zero_copy_only=False)
        )
        indices = words.indices.to_numpy()
        starts = self._offsets[slots][indices]
        lengths = (self._offsets[slots + 1] - self._offsets[slots])[indices]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        token_ids = np.insert(
            self._ids[concat_ranges(starts, lengths)],
            offsets[1:],
            self._vocabulary.end_id,
        )
        return token_ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids, self._offsets = np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def _slots_of(self, words: np.ndarray) -> np.ndarray:
        if len(self._ids) + len(self._slots) > REMEMBERED_IDS:
            self._forget()
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        uncached_words = words[slots < 0].tolist()
        slots[slots < 0] = len(self._slots) + np.arange(len(uncached_words))
        self._slots.update(zip(uncached_words, count(len(self._slots))))

        token_ids, end_offsets = [], []
        for word in uncached_words:
            token_ids += self._encode_word(word)
            end_offsets.append(len(token_ids))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.array(end_offsets, np.int64)]
        )
        self._ids = np.concatenate([self._ids, np.array(token_ids, TOKEN_ID_DTYPE)])
        return slots

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Plain words need no splitting, so they are preprocessed per character and passed to the model."""
        if self._vocabulary.word_ends and _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._prepared))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _prepare(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def _get_word_delimiters(definition: dict) -> bytes:
    """Return the ASCII bytes that always start a new token after a letter; empty if per-word encoding is unsafe."""
    steps = []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(component):
            steps += step.get(sequence_key, [step])
    added_tokens = definition["added_tokens"]
    reserved_chars = ascii_letters + "".join(token["content"] for token in added_tokens)
    has_match_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    has_wordlike_tokens = " " in reserved_chars or any(
        token["content"].isalpha() for token in added_tokens
    )
    if (
        steps not in _WORDWISE_PIPELINES
        or has_match_flags
        or has_wordlike_tokens
        or definition["model"].get("dropout")
    ):
        return b""
    return bytes(code for code in range(128) if chr(code) not in reserved_chars)


def _find_word_boundaries(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Return a mask marking each delimiter after an ASCII letter and each space before a one- or two-byte letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if delimiters and len(data):
        is_letter = (data | 0x20) - ord("a") < 26
        starts_word = is_letter | ((data >= 0xC3) & (data < 0xE0))
        is_boundary[1:-1] = is_letter[:-1] & np.isin(
            np.arange(256), list(delimiters)
        ).take(data[1:])
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_word[1:]
    return is_boundary
