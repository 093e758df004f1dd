"""Tests that per-word encoding produces the same token IDs as tokenizing the full text."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from labelmend.llm import tokens
from labelmend.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,;:!?)\"#'sAéÉ1×\x85\xa0 　́İΣ漢😀",
    "  ",
    " word",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@cache
def encoder_and_tokenizer(name):
    vocabulary = Vocabulary.load(name, end_id=7)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_full_text_tokenization(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(encoder, texts) == expected


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder, tokenizer = encoder_and_tokenizer("byte_bpe_50k.json")
    for text in (generate_text(seed, 2000) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [[*tokenizer.encode(text).ids, 7]]


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    model = models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    encoder = Encoder(Vocabulary(Tokenizer(model).to_str(), end_id=3))
    assert encode_texts(encoder, ["s s", None]) == [[2, 0, 3], [3]]
