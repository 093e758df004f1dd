"""Encode texts as token ids, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from labelmend.llm.batches import to_binary_array, split_batches_by_size, flatten_bytes

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 512

# A space followed by visible ASCII or Latin-1 letters; and the byte-level vocabulary space marker.
_PLAIN_WORD = r"^ (?:[!-~]|\xC3[\x80-\xBF])+$"
_SPACE = "\u0120"

_LETTER, _PUNCTUATION = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(string.ascii_letters.encode())] = _LETTER
_KINDS[list(b'.,;:!?)"#$%&*')] = _PUNCTUATION

# Sample text covering every kind of word boundary that texts are split on.
_PROBE = 'It\'s 1234 étés.\nNext,  line\n\nof ΟΔΟΣ: "a" (b)! c?; d   e#$%&*\nf \n'

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A JSON tokenizer definition for the ``tokenizers`` library and its end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def size(self) -> int:
        """Return the largest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )


class Encoder:
    """Produces the same ids as tokenizing each text whole, followed by the end id.

    If the tokenizer never merges across whitespace, or from a letter into punctuation, texts are
    encoded word by word and the results are cached. Otherwise they are encoded one text at a time.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._known: dict[bytes, bytes] = {}
        self._spelt = _token_byte_lengths(self._tokenizer)
        data, bounds = flatten_bytes(pa.array([_PROBE]))
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._word_by_word = self._by_word(data, bounds)[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encode_fn = self._by_word if self._word_by_word else self._by_text
        ids, bounds = encode_fn(*flatten_bytes(texts))
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _by_text(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_binary_array(data, bounds).to_pylist()
        return _flatten_ids(
            pa.concat_arrays([self._ask_apart([text]) for text in texts])
        )

    def _by_word(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so keep the oldest entries and evict the rest.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        split_offsets = _find_word_bounds(data, bounds)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids_by_word = np.fromiter(
            map(self._known.get, distinct.tolist()), object, len(distinct)
        )
        cache_misses = np.flatnonzero(np.equal(ids_by_word, None))
        is_plain = _is_normalization_safe(words.dictionary.take(cache_misses))
        for tokenize, indices in (
            (self._ask_together, cache_misses[is_plain]),
            (self._ask_apart, cache_misses[~is_plain]),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                chunk = indices[start : start + _WORDS_PER_CALL]
                ids_by_word[chunk] = tokenize(distinct[chunk].tolist()).to_numpy(
                    zero_copy_only=False
                )
        self._known.update(
            zip(
                distinct[cache_misses].tolist(),
                ids_by_word[cache_misses].tolist(),
                strict=True,
            )
        )
        ids, word_bounds = _flatten_ids(
            pa.array(ids_by_word, pa.large_binary()).take(words.indices)
        )
        return ids, word_bounds[np.searchsorted(split_offsets, bounds)]

    def _ask_apart(self, segments: list[bytes]) -> pa.Array:
        """Tokenize each segment independently and return its token ids packed as bytes."""
        texts = [segment.decode(errors="replace") for segment in segments]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE), bounds * ID_TYPE.itemsize
        )

    def _ask_together(self, words: list[bytes]) -> pa.Array:
        """Tokenize plain words as one text, split by token length; twice as fast as ``_ask_apart``."""
        text = b"".join(words).decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        token_offsets = np.append(0, np.cumsum(self._spelt[ids]))
        word_offsets = np.append(
            0, np.cumsum(np.fromiter(map(len, words), int, len(words)) - 1)
        )
        bounds = token_offsets.searchsorted(word_offsets)
        if bounds[-1] != len(ids) or not np.array_equal(
            token_offsets[bounds], word_offsets
        ):
            return self._ask_apart(words)
        return to_binary_array(ids, bounds * ID_TYPE.itemsize)


def make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a task function that yields batches with the token ids and offsets of their ``text``.

    The vocabulary is broadcast, so executors do not need a copy of its file. Each worker stores its
    encoder in the broadcast value, so the word cache is reused across tasks.
    """
    vocab_broadcast = spark.sparkContext.broadcast(
        {"fields": (vocabulary.definition, vocabulary.end_id)}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        worker_state = vocab_broadcast.value
        if "encoder" not in worker_state:
            # Each task has one core, so the tokenizer's own threads would only cause contention.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = Encoder(Vocabulary(*worker_state["fields"]))
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            yield batch, *worker_state["encoder"].encode(batch["text"])

    return encode


def _flatten_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(values)
    return data.view(ID_TYPE), bounds // ID_TYPE.itemsize


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length, excluding spaces, of each token in a byte-level vocabulary, by id."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocab = tokenizer.get_vocab()
    lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    lengths[list(vocab.values())] = [
        len(token.removesuffix(suffix).lstrip(_SPACE)) for token in vocab
    ]
    return lengths


def _is_normalization_safe(words: pa.Array) -> np.ndarray:
    """Check whether each word is a space followed by characters that no normalizer expands."""
    return pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: where whitespace begins, where punctuation follows a
    letter, and between a single newline and a letter."""
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2, E1, E2 or E3.
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    char_classes = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    is_letter = char_classes == _LETTER
    is_newline = data == 0x0A

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_newline[1:] | (data[1:] == 0x20))
    is_boundary[1:-1] |= is_boundary[:-2] & is_newline[:-1] & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (char_classes[1:] == _PUNCTUATION)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
