"""An adaptive context-mixing range coder for blocks of token ids.

The model and coder are reset for every block, so blocks can be decoded independently. A block is
split into lanes of consecutive ids. Each lane has its own arithmetic coder and all share one model,
so NumPy can vectorize across lanes, coding one id per lane per step with cache-resident tables.

An encoded block holds each lane's 32-bit word count (u16), followed by the words themselves.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1 << 21
MAX_VOCABULARY = 1 << 21

_IDS_PER_LANE = 512
_TOTAL_BITS = 30
_TOTAL = np.int32(1 << _TOTAL_BITS)
_SIZE, _WORD = np.dtype("<u2"), np.dtype("<u4")
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)

_ORDER_2_SLOTS = 1 << 18
_ORDER_2_MULTIPLIER = 162_013
# Cap the probability mass of the two predictions so that order 0 can always encode any id.
_GUESS_TOTAL = np.float32(0.98 * _TOTAL)
_MIN_MASS = _TOTAL >> 10
# Initial order-1 and order-2 weights, indexed by confidence level: one point if their predictions
# agree, and one if the previous order-2 prediction was correct.
_INITIAL_WEIGHTS = ((0.05, 0.1, 0.4), (0.05, 0.4, 0.45))
_LEARNING_RATE = np.float32(1 / 12)
_STEPS_PER_UPDATE = 4


class _MixtureModel:
    """Models the probability of each lane's next id as a weighted sum of three predictors.

    Orders 1 and 2 predict the id that last followed the same one- or two-id context. Order 0
    distributes the remaining mass over the vocabulary by frequency, with cumulative counts rebuilt
    whenever the number of observations doubles. Each weight moves towards its predictor's share of
    the observed id's probability. Weights are kept per preceding id, for three confidence levels.
    """

    def __init__(self, num_lanes: int, vocab_size: int) -> None:
        self.id_type = np.min_scalar_type(vocab_size - 1)
        self._counts = np.ones(vocab_size, np.int32)
        self._after_one = np.zeros(vocab_size, self.id_type)
        self._after_two = np.zeros(_ORDER_2_SLOTS, self.id_type)
        self._masses = np.tile(
            np.int32(np.multiply(_INITIAL_WEIGHTS, _GUESS_TOTAL)), vocab_size
        )
        self._guess = np.zeros((2, num_lanes), self.id_type)
        self._mass = np.zeros((2, num_lanes), np.int32)
        self._last = self._context = np.zeros(num_lanes, np.intp)
        self._was_right = np.zeros(num_lanes, bool)
        self._uncounted = [np.zeros(0, np.intp)]

    def predict(self, step: int) -> None:
        """Compute the order-1 and order-2 predictions and allocate the probability mass."""
        if step & (step - 1) == 0:
            self._refresh()
        order_1_ids = self._after_one.take(self._last, out=self._guess[0], mode="wrap")
        order_2_ids = self._after_two.take(
            self._context, out=self._guess[1], mode="wrap"
        )
        confidence = (order_1_ids == order_2_ids).view(np.uint8) + self._was_right.view(
            np.uint8
        )
        self._situation = self._last * 3 + confidence.astype(np.intp)
        for masses, mass in zip(self._masses, self._mass, strict=True):
            masses.take(self._situation, out=mass, mode="wrap")
        self._per_count = (_TOTAL - self._mass[0] - self._mass[1]) // self._counted
        self._learns = step % _STEPS_PER_UPDATE == 0

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains ``point``.

        Subtracts the predictions' masses, then looks up the remainder in the order-0 table.
        """
        starts = self._below.take(self._guess, mode="wrap") * self._per_count
        order_1_is_first = self._guess[0] < self._guess[1]
        starts[0] += self._mass[1] * (~order_1_is_first).astype(np.int32)
        starts[1] += self._mass[0] * order_1_is_first.astype(np.int32)
        mass_below = np.minimum(np.maximum(point, starts) - starts, self._mass)
        if self._by_count is None:
            self._by_count = np.arange(len(self._counts), dtype=self.id_type).repeat(
                self._counts
            )
        cumulative_count = (point - mass_below[0] - mass_below[1]) / self._per_count
        return self._by_count.take(cumulative_count.astype(np.int32), mode="clip")

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return their pre-update interval starts and widths."""
        indices = ids.astype(np.intp)
        is_correct = self._guess == ids
        hit_mass = self._mass * is_correct.astype(np.int32)
        mass_below = self._mass * (self._guess < ids).astype(np.int32)
        start = (
            self._below.take(indices, mode="wrap") * self._per_count
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self._counts.take(indices, mode="wrap") * self._per_count
            + hit_mass[0]
            + hit_mass[1]
        )
        # When lanes update the same entry, the last write wins in both the encoder and decoder.
        if self._learns:
            target_mass = hit_mass.astype(np.float32) * (
                _GUESS_TOTAL / width.astype(np.float32)
            )
            delta = (
                target_mass - (self._mass - _MIN_MASS).astype(np.float32)
            ) * _LEARNING_RATE
            for masses, mass in zip(self._masses, self._mass + delta.astype(np.int32)):
                masses[self._situation] = mass
        self._after_one[self._last] = self._after_two[self._context] = ids
        self._context = (self._last * _ORDER_2_MULTIPLIER + indices) & (
            _ORDER_2_SLOTS - 1
        )
        self._last, self._was_right = indices, is_correct[1]
        self._uncounted.append(indices)
        return start.astype(np.uint64), width.astype(np.uint64)

    def _refresh(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._below = np.cumsum(self._counts, dtype=np.int32) - self._counts
        self._counted = self._below[-1] + self._counts[-1]
        self._uncounted, self._by_count = [], None


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode a block of 1 to ``BLOCK_IDS`` ids, all of which must be less than ``vocab_size``."""
    if not (0 < len(ids) <= BLOCK_IDS and ids.max() < vocab_size <= MAX_VOCABULARY):
        raise ValueError(
            f"A block is 1 to {BLOCK_IDS} ids of a vocabulary up to {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _block_shape(len(ids))
    model = _MixtureModel(num_lanes, vocab_size)
    padded = np.pad(ids.astype(model.id_type), (0, num_lanes * num_steps - len(ids)))
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, ~np.uint64(0))
    words, carries = np.zeros((num_steps + 2) * num_lanes, _WORD), np.zeros(
        (num_steps + 2) * num_lanes, bool
    )
    cursor = np.arange(num_lanes)
    carry = np.zeros(num_lanes, bool)
    for step, row in enumerate(padded.reshape(num_lanes, num_steps).T.copy()):
        model.predict(step)
        start, width = model.observe(row)
        range_size >>= _TOTAL_BITS
        start *= range_size
        range_size *= width
        low += start
        carry |= low < start
        renorm_lanes = np.flatnonzero(range_size <= _WORD_MASK)
        write_pos = cursor[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[write_pos], carries[write_pos] = (renorm_low >> _WORD_BITS).astype(
            _WORD
        ), carry[renorm_lanes]
        low[renorm_lanes], cursor[renorm_lanes], carry[renorm_lanes] = (
            renorm_low << _WORD_BITS,
            write_pos + num_lanes,
            False,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    words[cursor], words[cursor + num_lanes], carries[cursor] = (
        low >> _WORD_BITS,
        low & _WORD_MASK,
        carry,
    )

    sizes = cursor // num_lanes + 2
    words, carries = (
        table.reshape(-1, num_lanes)[: sizes.max()] for table in (words, carries)
    )
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += carries[row]
        carries[row - 1] |= carries[row] & (words[row - 1] == 0)
    return (
        sizes.astype(_SIZE).tobytes()
        + words.T[np.arange(len(words)) < sizes[:, None]].tobytes()
    )


def decode_block(
    encoded: bytes | memoryview, num_ids: int, vocab_size: int
) -> np.ndarray:
    """Decode a block of ``num_ids`` token ids."""
    num_lanes, num_steps = _block_shape(num_ids)
    sizes = np.frombuffer(encoded, _SIZE, num_lanes)
    words = np.frombuffer(encoded, _WORD, offset=sizes.nbytes).copy()
    cursor = np.cumsum(sizes, dtype=np.intp) - sizes + 2
    model = _MixtureModel(num_lanes, vocab_size)
    value = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    range_size = np.full(num_lanes, ~np.uint64(0))
    ids = np.empty((num_steps, num_lanes), model.id_type)
    for step in range(num_steps):
        model.predict(step)
        range_size >>= _TOTAL_BITS
        ids[step] = model.id_at((value // range_size).astype(np.int32))
        start, width = model.observe(ids[step])
        value -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size <= _WORD_MASK)
        read_pos = cursor[renorm_lanes]
        value[renorm_lanes] = value[renorm_lanes] << _WORD_BITS | words.take(
            read_pos, mode="clip"
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = read_pos + 1
    return ids.T.astype(_WORD, order="C").ravel()[:num_ids]


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``num_ids`` ids."""
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
