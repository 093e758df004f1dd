"""Labelled training examples, encoded once and cached on the executors for all epochs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.scratch import cached
from labelmend.core.sizes import repartition_if_small
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import label_id, word_slots
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.operators.labels import fit_classes
from labelmend.operators.prepare import with_label
from labelmend.operators.splits import FIT, Split, ordered_split
from labelmend.operators.vocabulary import FEATURE_WIDTH, fit_vocabulary

# Above this many shards, each task processes several sequentially to keep shuffle blocks large.
MOST_TASKS = 32_768


@dataclass(frozen=True)
class EncodedExamples:
    """Encoded examples and the vocabulary and classes used to encode them.

    ``rows`` has columns ``(shard, row_id, split, label_id, slots)``, sorted within each partition.
    """

    rows: DataFrame
    shards: int
    split: Split
    words: Sequence[str]
    classes: Sequence[str]
    width: int

    @property
    def sizes(self) -> dict[str, int]:
        return self.split.sizes

    @property
    def tasks(self) -> int:
        return min(self.shards, MOST_TASKS)

    def of(self, *splits: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*splits))


def prepare_examples(
    training: DataFrame,
    split: Split | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    width: int = FEATURE_WIDTH,
) -> AbstractContextManager[EncodedExamples]:
    """Split ``(row_id, text, category)`` rows, fit the vocabulary and classes, and encode all rows.

    The vocabulary and classes are built from the fit and validation splits, never the test split.
    """
    split = split or ordered_split(training)
    train_df = with_label(training.filter(split.is_training))
    words = fit_vocabulary(train_df, width)
    classes = fit_classes(train_df, settings.least_label_rows)
    return _encode_examples(training, split, settings, words, classes, width)


def prepare_examples_for_model(
    model: Classifier,
    training: DataFrame,
    split: Split,
    settings: Settings = DEFAULT_SETTINGS,
) -> AbstractContextManager[EncodedExamples]:
    """Encode rows with an existing model's vocabulary and classes, for fine-tuning."""
    return _encode_examples(
        training, split, settings, model.words, model.classes, model.width
    )


@contextmanager
def _encode_examples(
    training: DataFrame,
    split: Split,
    settings: Settings,
    words: Sequence[str],
    classes: Sequence[str],
    width: int,
) -> Iterator[EncodedExamples]:
    """Encode rows with the given vocabulary and classes, and hash-partition them by ``row_id``.

    Vocabulary indices are shuffled instead of raw text. Unique ids give balanced shards with the
    same label distribution, regardless of skew in the labels, segments or texts.
    """
    num_shards = settings.shards(split.sizes[FIT])
    encoded_df = with_label(repartition_if_small(training)).select(
        F.pmod(F.hash("row_id"), F.lit(num_shards)).alias("shard"),
        "row_id",
        split.name.alias("split"),
        label_id(classes).alias("label_id"),
        word_slots(words).alias("slots"),
    )
    sharded_df = encoded_df.repartitionById(
        min(num_shards, MOST_TASKS), F.col("shard") % MOST_TASKS
    )
    with cached(sharded_df.sortWithinPartitions("shard", "row_id")) as cached_df:
        yield EncodedExamples(cached_df, num_shards, split, words, classes, width)
