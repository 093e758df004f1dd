"""Split batches of texts into words and hash their character n-grams."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from labelmend.llm.batches import (
    to_binary_array,
    flatten_bytes,
    owners,
    concat_ranges,
    find_run_starts,
)

NGRAM_SIZES = range(3, 7)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """Dictionary-encoded words: occurrence ``i`` is ``distinct[word[i]]`` in text ``text[i]``."""

    text: np.ndarray
    word: np.ndarray
    distinct: list[str]

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase words on ASCII whitespace and punctuation."""
        data, bounds = flatten_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_AS_SPACE).lower(), np.uint8
        )
        word_lists = pc.ascii_split_whitespace(
            to_binary_array(normalized, bounds).view(pa.string())
        )
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = (
            word_lists.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
        )
        joined = b" ".join(encoded.dictionary.to_numpy(zero_copy_only=False))
        distinct = joined.decode(errors="replace").lower().split(" ") if joined else []
        text_indices = owners(word_lists.value_lengths().to_numpy())[is_word]
        return cls(text_indices, encoded.indices.to_numpy(), distinct)

    def once_per_text(self) -> Words:
        pairs = np.sort(self.text << 32 | self.word)
        pairs = pairs[find_run_starts(pairs)]
        return Words(pairs >> 32, pairs & 0xFFFFFFFF, self.distinct)

    def hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        encoded = map(str.encode, self.distinct)
        return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(self.distinct))

    def subwords(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of distinct-word indices (ascending) and subword hashes.

        A word's subwords are the whole word and the character n-grams of ``<word>``.
        """
        delimited = "".join(map("<{}>".format, self.distinct)) + " " * NGRAM_SIZES.stop
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = np.fromiter(map(len, self.distinct), np.int64, len(self.distinct)) + 2
        word_indices = owners(lengths)
        positions = concat_ranges(0, lengths)
        hashes = np.zeros((len(word_indices), len(NGRAM_SIZES) + 1), np.uint64)
        rolling_hash = np.zeros(len(word_indices), np.uint64)
        for size in range(1, NGRAM_SIZES.stop):
            rolling_hash = (
                rolling_hash + code_points[size - 1 : size - 1 + len(word_indices)]
            ) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                hashes[:, size - NGRAM_SIZES.start] = rolling_hash
        hashes[positions == 0, -1] = self.hashes()
        is_valid = np.column_stack(
            [
                (lengths[word_indices] - positions)[:, None] >= NGRAM_SIZES,
                positions == 0,
            ]
        )
        return np.repeat(word_indices, is_valid.sum(axis=1)), hashes[is_valid].view(
            np.int64
        )

    def spread(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join word occurrences to entries keyed by sorted word index; return (text, entry) indices."""
        entries_per_word = np.bincount(word_indices, minlength=len(self.distinct))
        match_counts = entries_per_word[self.word]
        return np.repeat(self.text, match_counts), concat_ranges(
            (np.cumsum(entries_per_word) - entries_per_word)[self.word], match_counts
        )
