"""Winnowing: selects an anchor for each window of a text, based only on that window's bytes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from labelmend.llm.batches import find_run_starts
from labelmend.llm.suffix_sort import HASH_BASE, compute_powers

# Hash texts in small chunks so that the arrays fit in the CPU cache.
_BYTES_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Excerpts(NamedTuple):
    """Byte ranges whose windows share an anchor. Each spans ``size`` bytes from ``start`` in the
    text at index ``text``. ``before`` is the anchor's offset in the range, ``anchor`` its hash.
    """

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    before: np.ndarray
    size: np.ndarray


def extract_excerpts(
    data: np.ndarray, offsets: np.ndarray, window: int, slack: int
) -> Excerpts:
    """Group consecutive windows that share an anchor into excerpts.

    Texts must be between ``window`` and half a million bytes long. A window's anchor is its
    substring of ``window - slack`` bytes with the minimum polynomial hash, the leftmost on a tie
    (Schleimer et al., 2003).
    """
    chunk_bounds = [*find_run_starts(offsets[:-1] // _BYTES_AT_ONCE), len(offsets) - 1]
    max_bytes = np.diff(offsets[chunk_bounds]).max()
    powers = compute_powers(HASH_BASE, max_bytes + 1)[1:]
    inverse_powers = compute_powers(pow(HASH_BASE, -1, 1 << 64), max_bytes)
    chunk_results = []
    for first, stop in pairwise(chunk_bounds):
        chunk_offset = offsets[first]
        chunk = data[offsets[first] : offsets[stop]]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = prefix_sums[window - slack :] - prefix_sums[: slack - window]
        hashes *= inverse_powers[: len(hashes)]
        min_positions = _sliding_argmin(hashes, slack + 1)
        starts = np.union1d(
            find_run_starts(min_positions), offsets[first:stop] - chunk_offset
        )
        anchor_pos = min_positions[starts]
        chunk_results.append(
            (
                hashes[anchor_pos].view(np.int64),
                starts + chunk_offset,
                anchor_pos - starts,
            )
        )
    anchor_hashes, starts, anchor_offsets = np.concatenate(chunk_results, axis=1)
    text_idx = offsets.searchsorted(starts, "right") - 1
    sizes = (
        np.minimum(np.append(starts[1:] - 1 + window, len(data)), offsets[text_idx + 1])
        - starts
    )
    # Drop runs that start so near the end of a text that all their windows cross into the next.
    columns = (
        text_idx,
        anchor_hashes,
        starts - offsets[text_idx],
        anchor_offsets,
        sizes,
    )
    return Excerpts(*(column[sizes >= window] for column in columns))


def collapse_periodic_excerpts(
    data: np.ndarray, offsets: np.ndarray, excerpts: Excerpts
) -> tuple[Excerpts, np.ndarray]:
    """Deduplicate consecutive identical excerpts.

    Returns the first excerpt of each run and the distance in bytes to its last duplicate. Text with
    a short period, such as a long row of dashes, repeats the same excerpt once per period.
    Shuffling every copy would inflate the data hundreds of times.
    """
    starts = offsets[excerpts.text] + excerpts.start
    is_duplicate = np.zeros(len(excerpts.text), bool)
    run_bounds = np.append(
        find_run_starts(excerpts.text, excerpts.anchor, excerpts.size), len(starts)
    )
    for run in np.flatnonzero(np.diff(run_bounds) > 1):
        first, stop = run_bounds[run : run + 2]
        size = excerpts.size[first]
        rel_starts = starts[first:stop] - starts[first]
        segment = data[starts[first] : starts[stop - 1] + size]
        period = rel_starts[1]
        mismatches = np.cumulative_sum(
            segment[period:] != segment[:-period], include_initial=True
        )
        is_duplicate[first + 1 : stop] = (
            mismatches[rel_starts[:-1] + size] == mismatches[rel_starts[:-1]]
        )
    first_idx = np.flatnonzero(~is_duplicate)
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    return (
        Excerpts(*(column[first_idx] for column in excerpts)),
        starts[last_idx] - starts[first_idx],
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing only high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)
