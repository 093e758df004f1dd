"""Hyperparameters that, together with the training data, fully determine the trained weights."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters, recorded with a saved model. Defaults give the standard network.

    Attributes:
        learning_rate: Adam learning rate; not scaled by input size or batch size.
        least_label_rows: Labels with fewer training rows are mapped to ``Unknown``.
        parallel_shards: Target number of shards of the fit split, trained in parallel.
        small_shard_rows: Fewer shards are used if they would still stay within this many rows.
        large_shard_rows: More shards are used if needed to stay within this many rows per shard.
    """

    batch_size: int = 32
    epochs: int = 3
    dropout: float = 0.0
    hidden_units: int = 512
    learning_rate: float = 0.003
    seed: int = 0
    least_label_rows: int = 1
    parallel_shards: int = 8
    small_shard_rows: int = 1_000
    large_shard_rows: int = 250_000

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if name not in ("dropout", "seed") and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"Dropout must be at least 0 and below 1, not {self.dropout}"
            )

    def shards(self, num_fit_rows: int) -> int:
        """Return the shard count, which ignores cluster size so that training is reproducible."""
        target_shards = min(
            self.parallel_shards, math.ceil(num_fit_rows / self.small_shard_rows)
        )
        return max(1, target_shards, math.ceil(num_fit_rows / self.large_shard_rows))


DEFAULT_SETTINGS = Settings()
