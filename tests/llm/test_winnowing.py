"""Tests that excerpts cover each window exactly once and identical windows get the same anchor."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmend.llm import winnowing
from labelmend.llm.batches import flatten_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=6, max_size=40), min_size=1), st.integers(0, 5))
def test_anchors_depend_only_on_window_content(texts, max_anchor_offset):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "_BYTES_AT_ONCE", 30)
        excerpts = winnowing.extract_excerpts(
            *flatten_bytes(pa.array(texts)), 6, max_anchor_offset
        )
    window_positions, anchors_by_window = [], {}
    for text_index, anchor, start, anchor_offset, size in zip(*excerpts):
        for pos in range(start, start + size - 5):
            window_positions.append((text_index, pos))
            window_anchor = (anchor, start + anchor_offset - pos)
            assert (
                anchors_by_window.setdefault(
                    texts[text_index][pos : pos + 6], window_anchor
                )
                == window_anchor
            )
            assert 0 <= window_anchor[1] <= max_anchor_offset
    assert window_positions == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 5)
    ]
