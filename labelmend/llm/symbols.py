"""Represent texts as sequences of byte or word symbols, so the same suffix sort handles both."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from labelmend.llm.batches import to_binary_array, flatten_bytes


class ByteSymbols:
    """Concatenated texts as ``symbols``, one per byte, with the text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array) -> None:
        self.symbols, self.bounds = flatten_bytes(texts)

    def hashes(self) -> np.ndarray:
        """Return a hash for each symbol that is stable across batches."""
        return self.symbols

    def byte_spans(
        self, text_indices: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges ``[start, stop)`` to byte offsets within the given texts."""
        return start, stop


class Words:
    """Like ``ByteSymbols``, but with one symbol per word. Words are split on ASCII whitespace.

    Within a batch, two words have the same symbol only if they have the same bytes.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self._text_starts = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.pad(in_word[:-1] & in_word[1:], 1)
        continues_word[self._text_starts] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bounds = np.cumulative_sum(
            self._stops - self._starts, include_initial=True
        )
        encoded = to_binary_array(data[in_word], word_bounds).dictionary_encode()
        self._distinct = encoded.dictionary
        self.symbols = encoded.indices.to_numpy().view(np.uint32)
        self.bounds = self._starts.searchsorted(self._text_starts)

    def hashes(self) -> np.ndarray:
        distinct = self._distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, distinct), np.uint64)[self.symbols]

    def byte_spans(
        self, text_indices: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offset = self.bounds[text_indices]
        byte_offset = self._text_starts[text_indices]
        return (
            self._starts[word_offset + start] - byte_offset,
            self._stops[word_offset + stop - 1] - byte_offset,
        )


SymbolUnit = type[ByteSymbols] | type[Words]
