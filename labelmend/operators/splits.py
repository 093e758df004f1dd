"""Split rows into fit, validation and test sets of exact sizes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import KeyRankIndex, add_row_numbers
from labelmend.core.scratch import materialize

FIT = "fit"
VALIDATION = "validation"
TEST = "test"

# The fraction of all rows used for training, and the fraction of those used to fit the weights.
# The remaining training rows form the validation set.
TRAINING_FRACTION = 0.8
FIT_FRACTION = 0.9


@dataclass(frozen=True)
class Split:
    """Two split boundaries on ``key``, applied as filters that can be pushed down to the scan."""

    key: Column
    last_fit: int | None
    last_training: int | None
    sizes: dict[str, int]

    @property
    def is_training(self) -> Column:
        """True for fit and validation rows, from which both dictionaries are built."""
        return self._up_to(self.last_training)

    @property
    def is_test(self) -> Column:
        return ~self.is_training

    @property
    def name(self) -> Column:
        is_fit = self._up_to(self.last_fit)
        return F.when(is_fit, FIT).when(self.is_training, VALIDATION).otherwise(TEST)

    def on(self, key: Column) -> Split:
        """Return a copy with the same boundaries, for a table whose key has a different name."""
        return replace(self, key=key)

    def _up_to(self, upper_bound: int | None) -> Column:
        return F.lit(False) if upper_bound is None else self.key <= upper_bound


def ordered_split(
    df: DataFrame,
    key: Column | None = None,
    training_share: float = TRAINING_FRACTION,
    fit_share: float = FIT_FRACTION,
) -> Split:
    """Split rows ordered by a unique bigint key (default ``row_id``), rounding sizes down."""
    key = F.col("row_id") if key is None else key
    rank_index = KeyRankIndex(df, key)
    sizes = _compute_split_sizes(rank_index.count, training_share, fit_share)
    return Split(
        key, *rank_index.keys_at([sizes[FIT], sizes[FIT] + sizes[VALIDATION]]), sizes
    )


def split_by_row_number(df: DataFrame, row_number: Column) -> Split:
    """Return the default split for rows already numbered consecutively from 1."""
    sizes = _compute_split_sizes(df.count(), TRAINING_FRACTION, FIT_FRACTION)
    return Split(row_number, sizes[FIT], sizes[FIT] + sizes[VALIDATION], sizes)


def shuffled_split(
    df: DataFrame,
    seed: int = 0,
    training_share: float = TRAINING_FRACTION,
    fit_share: float = FIT_FRACTION,
) -> Split:
    """Split rows in a pseudorandom order determined only by ``row_id`` and the seed."""
    # For a given seed this hash permutes the 64-bit integers, so unique IDs stay unique.
    return ordered_split(
        df, F.xxhash64(F.lit(seed), "row_id"), training_share, fit_share
    )


def fit_only_split(df: DataFrame) -> Split:
    """Assign every row to the fit set, with no holdout."""
    row_count, max_row_id = df.agg(F.count("*"), F.max("row_id")).first()
    return Split(
        F.col("row_id"),
        max_row_id,
        max_row_id,
        {FIT: row_count, VALIDATION: 0, TEST: 0},
    )


def stratified_split(
    df: DataFrame, training_share: float = TRAINING_FRACTION
) -> DataFrame:
    """Add ``split``: per ``label``, the first rows by ``row_id`` are training and the rest test.

    Global row numbering by (label, row_id) spreads a skewed label across many tasks, unlike a
    window partitioned by label.
    """
    numbered = add_row_numbers(df, ["label", "row_id"], "_number")
    test_start = F.min("_number") + F.floor(
        F.count("*") * F.lit(_to_decimal(training_share))
    )
    boundaries = numbered.groupBy("label").agg(
        test_start.cast("bigint").alias("_first_test")
    )
    split = F.when(F.col("_number") < F.col("_first_test"), "training").otherwise(TEST)
    joined = lookup_join(numbered, materialize(boundaries, "label-cuts"), "label")
    return joined.select(*df.columns, split.alias("split"))


def _compute_split_sizes(
    row_count: int, training_share: float, fit_share: float
) -> dict[str, int]:
    training_size = int(row_count * _to_decimal(training_share))
    fit_size = int(training_size * _to_decimal(fit_share))
    return {
        FIT: fit_size,
        VALIDATION: training_size - fit_size,
        TEST: row_count - training_size,
    }


def _to_decimal(share: float) -> Decimal:
    """Validate a share and convert it to Decimal, so float error cannot round a size down."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return Decimal(str(share))
