"""A trained model: vocabulary, class labels and network weights."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from labelmend.functions.labels import UNKNOWN_LABEL
from labelmend.model.network import Weights

# Weights are broadcast to executors and summed in tasks. This limits each copy to 64 MB.
MAX_PARAMETERS = 8_000_000


@dataclass(frozen=True, eq=False)
class Classifier:
    """A trained network where ``words[i]`` maps to input ``i + 1``, ``classes[j]`` to output ``j``."""

    words: Sequence[str]
    classes: Sequence[str]
    weights: Weights

    def __post_init__(self) -> None:
        num_inputs, num_units = self.weights.hidden.shape
        num_classes = len(self.classes)
        shapes = [param.shape for param in self.weights]
        if (
            shapes[1:] != [(num_units,), (num_units, num_classes), (num_classes,)]
            or len(self.words) >= num_inputs
        ):
            raise ValueError(
                f"Weights of shapes {shapes} do not fit {len(self.words)} words "
                f"and {num_classes} classes"
            )
        if (
            len(set(self.words)) < len(self.words)
            or len(set(self.classes)) < num_classes
        ):
            raise ValueError("Words and classes must be distinct")
        if UNKNOWN_LABEL not in self.classes:
            raise ValueError(f"The classes must include {UNKNOWN_LABEL!r}")
        if (num_inputs + num_classes) * num_units > MAX_PARAMETERS:
            raise ValueError(
                f"Weights of shapes {shapes} exceed {MAX_PARAMETERS} parameters"
            )

    @property
    def width(self) -> int:
        """Number of inputs, including slot 0 and any that a short vocabulary leaves unused."""
        return len(self.weights.hidden)

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of the vocabulary, class labels and weights."""
        metadata = json.dumps([self.words, self.classes]).encode()
        return hashlib.sha256(metadata + self.weights.flatten().tobytes()).hexdigest()
