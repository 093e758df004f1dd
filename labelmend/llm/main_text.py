"""Extracts the main text of web pages by labelling their blocks with a bidirectional LSTM.

Each page is a sequence of leaf blocks, represented by their tag paths and hashed words
(Leonhardt et al., 2020). The network reads the whole page in both directions and classifies every
block. It is trained on a bounded sample; inference then runs per partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.llm.batches import split_batches_by_size, concat_ranges
from labelmend.llm.html_blocks import PATH_BITS, Block, leaf_blocks
from labelmend.llm.html_examples import Example, generate_training_examples
from labelmend.llm.lstm import BiLstm
from labelmend.llm.optimizer import Adam
from labelmend.llm.sampling import hash_sample
from labelmend.llm.subwords import Words

MAX_PAGES = 400
MAX_PAGE_BYTES = 128 << 10

_WORD_BUCKETS = 64
_NESTING_STEPS = 4
_FEATURES = PATH_BITS + _WORD_BUCKETS + _NESTING_STEPS + 3
_EMBEDDING_DIM = 24
_HIDDEN_UNITS = 16
_EXAMPLES_PER_PAGE = 12
_STEPS = 1000
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.02
# Each training step crops longer pages to a random window of this many blocks.
_TRAINING_BLOCKS = 40
_BATCH_BYTES = 2 << 20
_BLOCKS_PER_BATCH = 1 << 14


def fit_block_labeller(
    pages: DataFrame, max_pages: int = MAX_PAGES, max_page_bytes: int = MAX_PAGE_BYTES
) -> BiLstm:
    """Train on a hash sample of up to ``max_pages`` pages, each at most ``max_page_bytes`` long.

    Duplicate pages count once. If no sampled page has text, the model learns only page layout.
    """
    eligible_pages = pages.select(_html_column()).filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    sample = hash_sample(
        eligible_pages, F.xxhash64("html"), max_pages, pages.count()
    ).collect()
    parsed = [blocks for (html,) in sample if (blocks := leaf_blocks(html))]
    examples = generate_training_examples(
        parsed or [leaf_blocks("text")], max_pages * _EXAMPLES_PER_PAGE
    )
    return train(list(examples))


def train(examples: Sequence[Example], steps: int = _STEPS) -> BiLstm:
    """Train a labeller on pages with per-block labels, such as manually annotated pages."""
    blocks = chain.from_iterable(page for page, _ in examples)
    features = np.concatenate(
        [_extract_features(batch) for batch in batched(blocks, _BLOCKS_PER_BATCH >> 3)]
    )
    labels = np.concatenate([np.float32(page_labels) for _, page_labels in examples])
    offsets = _page_bounds([page for page, _ in examples])
    model = BiLstm.initial(_FEATURES, _EMBEDDING_DIM, _HIDDEN_UNITS)
    rng = np.random.default_rng(0)
    optimizer = Adam(model)
    for step in range(steps):
        page_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
        window_sizes = np.minimum(np.diff(offsets)[page_indices], _TRAINING_BLOCKS)
        rows = concat_ranges(
            rng.integers(
                offsets[page_indices], offsets[page_indices + 1] - window_sizes + 1
            ),
            window_sizes,
        )
        gradients = model.gradient(
            features[rows], np.append(0, np.cumsum(window_sizes)), labels[rows]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return model


def label_blocks(model: BiLstm, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a boolean mask of the main-text blocks for each page."""
    block_batches = batched(chain.from_iterable(pages), _BLOCKS_PER_BATCH)
    embeddings = [
        model.embedding[:0],
        *(_extract_features(batch) @ model.embedding for batch in block_batches),
    ]
    offsets = _page_bounds(pages)
    is_main = model.logits(np.concatenate(embeddings), offsets) > 0
    return [is_main[start:stop] for start, stop in pairwise(offsets)]


def extract_main_text(pages: DataFrame, model: BiLstm) -> DataFrame:
    """Add or replace ``text`` with the main text of the full ``html``, one line per block.

    The text is empty if the page is null, empty or has no main-text block. Pages may be of any
    length, and duplicate rows each get the same text.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for batch in split_batches_by_size(
            [pa.record_batch({"html": htmls})], "html", _BATCH_BYTES
        ):
            parsed = list(map(leaf_blocks, batch["html"].to_pylist()))
            main_blocks = map(compress, parsed, label_blocks(model, parsed))
            texts.append(
                pa.array(
                    ["\n".join(block.text for block in page) for page in main_blocks]
                )
            )
        return pa.concat_arrays(texts)

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string").asNondeterministic()(_html_column())
    )


def _html_column() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias(
        "html"
    )


def _page_bounds(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    return np.cumsum([0, *map(len, pages)])


def _extract_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return each block's path bits, hashed term frequencies, nesting, length and link density."""
    texts, paths, depths, opened_counts, link_densities = zip(*blocks, strict=True)
    path_bytes = b"".join(path.to_bytes(PATH_BITS // 8) for path in paths)
    path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8)).reshape(
        -1, PATH_BITS
    )
    words = Words.of(pa.array(texts, pa.string()))
    buckets = (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    flat_indices = words.text * _WORD_BUCKETS + buckets[words.word]
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    word_counts = bucket_counts.sum(axis=1, keepdims=True)
    nesting = np.greater.outer(opened_counts, range(_NESTING_STEPS))
    features = (
        path_bits,
        bucket_counts / (word_counts + 8),
        nesting,
        np.log1p(word_counts) / 2,
        np.log(depths),
        link_densities,
    )
    return np.column_stack([np.asarray(feature, np.float32) for feature in features])
