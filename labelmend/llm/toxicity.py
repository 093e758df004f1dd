"""A toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

Embeddings and softmax are trained jointly (Joulin et al., 2017). Subwords are words and their
character n-grams (Bojanowski et al., 2017), so an unseen misspelling shares most of its embeddings
with the correct spelling.

Even in a toxic text only a few percent of the words are abusive, so averaging all subwords loses
the signal in noise. Therefore only subwords that are significantly more frequent in toxic examples
get an embedding, and those with weaker evidence are regularised more strongly by weight decay.
All other subwords count in the mean as zero vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.ranking import first_per_group
from labelmend.llm import tables
from labelmend.llm.batches import (
    split_batches_by_size,
    map_batches,
    owners,
    release_memory,
    find_run_starts,
)
from labelmend.llm.optimizer import Adam
from labelmend.llm.sampling import hash_sample
from labelmend.llm.subwords import Words
from labelmend.model.network import softmax

MAX_EXAMPLES = 12_000
THRESHOLD = 0.5

_EMBEDDING_DIM = 8
_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.02
# Maximum subword dropout rate per text and step. Dropout simulates obfuscated words.
_MAX_DROPOUT = 0.5
# Added to a text's subword count, so that one word cannot dominate a very short text.
_SMOOTHING = 1000
# The log ratio of a subword's document frequencies in toxic and clean texts must exceed
# _CONFIDENCE standard errors plus _MARGIN.
_CONFIDENCE = 2.0
_MARGIN = 0.25
_BATCH_BYTES = 1 << 20
_HASH_FILTER_BITS = 20


class SubwordBags(NamedTuple):
    """Sparse matrix: ``share[i]`` is the smoothed frequency of ``subword[i]`` in ``text[i]``."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, known: np.ndarray) -> SubwordBags:
        words = Words.of(texts)
        word_idx, hashes = words.subwords()
        totals = (
            np.bincount(words.text, np.bincount(word_idx)[words.word], len(texts))
            + _SMOOTHING
        )
        positions, vocab_idx = _lookup_hashes(hashes, known)
        text_idx, entry_idx = words.spread(word_idx[positions])
        pairs, counts = np.unique(
            text_idx << 32 | vocab_idx[entry_idx], return_counts=True
        )
        return cls(pairs >> 32, pairs & 0xFFFFFFFF, counts / totals[pairs >> 32])

    def mean(self, vectors: np.ndarray, num_texts: int) -> np.ndarray:
        """Mean-pool ``vectors``, which has one row per known subword, for each text."""
        return _weighted_sums(vectors, self.subword, self.share, self.text, num_texts)


class ToxicityModel(NamedTuple):
    """Model parameters. ``embeddings[i]`` belongs to the hash ``subwords[i]``; hashes are sorted."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        pooled = SubwordBags.of(texts, self.subwords).mean(self.embeddings, len(texts))
        return softmax(pooled @ self.weights + self.bias)[:, 1]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the full texts and ``toxic`` labels (0 or 1) of up to ``max_examples`` documents.

    Documents are sampled by ``doc_id`` hash. Only their bags of significant subwords are collected
    to the driver. Labels with a null id or value are ignored, and conflicting labels for an id or a
    text resolve to 1. Texts are deduplicated. Without toxic examples, every text is predicted clean.
    """
    non_null_labels = labels.select(
        tables.doc_id(), F.col("toxic").cast("int")
    ).dropna()
    doc_labels = (
        non_null_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = hash_sample(
        doc_labels, F.xxhash64("doc_id"), max_examples, doc_labels.count()
    )
    labelled = documents.select(tables.doc_id(), tables.text()).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = first_per_group(labelled, ["doc_id"], [F.xxhash64("text")])
    with tables.workspace(documents.sparkSession) as materialize:
        examples = materialize(
            deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        known, evidence = _select_significant_subwords(examples)
        schema = "key long, toxic int, subword array<int>, share array<float>"
        keyed = examples.withColumn("key", F.xxhash64("text"))
        encoded = (
            map_batches(keyed, partial(_encode_bag_batches, known), schema)
            .toArrow()
            .sort_by("key")
        )
    subwords, frequencies = (
        encoded[name].combine_chunks() for name in ("subword", "share")
    )
    text_idx = owners(subwords.value_lengths().to_numpy())
    bags = SubwordBags(
        text_idx, subwords.flatten().to_numpy(), frequencies.flatten().to_numpy()
    )
    return ToxicityModel(
        known, *train_weights(bags, encoded["toxic"].to_numpy(), evidence)
    )


def train_weights(
    bags: SubwordBags, labels: np.ndarray, evidence: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit embeddings, softmax weights and bias by minimising the L2-regularised cross-entropy."""
    scale = evidence[:, None] * _SMOOTHING / 10
    embeddings = np.zeros((len(evidence), _EMBEDDING_DIM))
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.1, (_EMBEDDING_DIM, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [2.0, 1.0])
    optimizer = Adam([embeddings, weights, bias])
    targets = np.eye(2)[labels]
    for step in range(_STEPS):
        dropout_rates = rng.uniform(0, _MAX_DROPOUT, len(labels))
        masked = bags._replace(
            share=bags.share * (rng.random(len(bags.text)) >= dropout_rates[bags.text])
        )
        # Both maps are linear, so the softmax weights can be applied before mean pooling.
        logit_grad = (
            softmax(masked.mean(embeddings * scale @ weights, len(labels)) + bias)
            - targets
        )
        subword_grad = scale * _weighted_sums(
            logit_grad, masked.text, masked.share, masked.subword, len(embeddings)
        )
        gradients = (
            subword_grad @ weights.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ subword_grad + _WEIGHT_DECAY * weights,
            logit_grad.sum(axis=0),
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _STEPS))
    return embeddings * scale, weights, bias


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column that scores ``text`` from 0 to 1, without truncation. Null counts as empty.

    For a text without known subwords, such as an empty one, the score depends only on the bias.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        scores = np.concatenate(
            [[], *(model.scores(chunk["text"]) for chunk in chunks)]
        )
        release_memory()
        return pa.array(scores)

    # Mark as nondeterministic so the optimizer does not copy the UDF into a filter and run it twice.
    return F.arrow_udf(score_batch, "double").asNondeterministic()(tables.text())


def add_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column without a shuffle. Duplicate rows are kept."""
    return documents.withColumn("score", toxicity_score(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.filter(toxicity_score(model) < threshold)


def _select_significant_subwords(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of subwords associated with toxicity, and their evidence scores.

    Evidence is a lower confidence bound on the log ratio of toxic to clean document frequency.
    """
    num_toxic, num_clean = examples.selectExpr(
        "count_if(toxic = 1) + 1", "count_if(toxic = 0) + 1"
    ).first()
    counts = map_batches(
        examples, _count_subwords_by_label, "subword long, clean long, toxic long"
    )
    toxic_count = F.sum("toxic") + 0.5
    clean_count = F.sum("clean") + 1
    log_ratio = F.log(toxic_count / num_toxic) - F.log(clean_count / num_clean)
    evidence = (
        log_ratio - _CONFIDENCE * F.sqrt(1 / toxic_count + 1 / clean_count) - _MARGIN
    )
    significant = (
        counts.groupBy("subword").agg(evidence.alias("evidence")).filter("evidence > 0")
    )
    vocab = significant.toArrow().sort_by("subword")
    return vocab["subword"].to_numpy(), vocab["evidence"].to_numpy()


def _count_subwords_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each subword, per batch."""
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        words = Words.of(batch["text"]).once_per_text()
        word_idx, hashes = words.subwords()
        encoded = pa.array(hashes).dictionary_encode()
        text_idx, entry_idx = words.spread(word_idx)
        pairs = np.sort(text_idx << 32 | encoded.indices.to_numpy()[entry_idx])
        pairs = pairs[find_run_starts(pairs)]
        bins = 2 * (pairs & 0xFFFFFFFF) + batch["toxic"].to_numpy()[pairs >> 32]
        clean, toxic = (
            np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {"subword": encoded.dictionary, "clean": clean, "toxic": toxic}
        )


def _encode_bag_batches(
    known: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        bags = SubwordBags.of(batch["text"], known)
        offsets = bags.text.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "toxic": batch["toxic"],
                "subword": pa.ListArray.from_arrays(
                    offsets, bags.subword.astype(np.int32)
                ),
                "share": pa.ListArray.from_arrays(
                    offsets, bags.share.astype(np.float32)
                ),
            }
        )


def _lookup_hashes(
    hashes: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matches in ``hashes`` and in the sorted ``known`` array."""
    prefix_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
    prefix_filter[known >> (64 - _HASH_FILTER_BITS)] = True
    candidates = np.flatnonzero(prefix_filter[hashes >> (64 - _HASH_FILTER_BITS)])
    vocab_idx = known.searchsorted(hashes[candidates]).clip(max=len(known) - 1)
    is_known = known[vocab_idx] == hashes[candidates]
    return candidates[is_known], vocab_idx[is_known]


def _weighted_sums(
    vectors: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Scatter-add each ``weights[i] * vectors[sources[i]]`` into output row ``targets[i]``."""
    sums = [
        np.bincount(targets, weights * column[sources], num_rows)
        for column in vectors.T
    ]
    return np.column_stack(sums)
