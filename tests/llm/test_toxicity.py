"""Tests for the toxicity classifier on held-out rows."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from labelmend.core.frames import create_small_df
from labelmend.llm.subwords import Words
from labelmend.llm.toxicity import drop_toxic, fit_toxicity, add_toxicity_score
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)

# Mild insults used as synthetic toxic terms.
INSULTS = ("nincompoop", "blockhead", "scoundrel")


def generate_toxic_text(seed, word):
    return (
        f"{generate_text(seed, 30)} {word} {generate_text(-seed, 30)} {word.upper()}!"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i, INSULTS[i % 3]) if i < 60 else generate_text(i, 60))
        for i in range(400)
    ]
    labels = [(i, int(i < 60)) for i in range(400)] + [
        (1, 0),
        (None, 1),
        (900, None),
        (903, 0),
    ]
    labels_df = create_small_df(spark, labels, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, rows + make_edge_case_documents()), labels_df)


def test_subwords_include_word_and_ngrams_with_boundary_markers():
    words = Words.of(pa.array([None, " Été, abcd!", "", "xbcd"]))
    assert (words.text.tolist(), words.distinct) == ([1, 1, 3], ["été", "abcd", "xbcd"])
    word_ids, hashes = words.subwords()
    assert word_ids.tolist() == [0] * 7 + [1] * 11 + [2] * 11
    assert len(set(hashes[word_ids == 1]) & set(hashes[word_ids == 2])) == len(
        {"bcd", "cd>", "bcd>"}
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspelled_texts = [
        generate_toxic_text(1000, word)
        for word in ("nincompooop", "blokhead", "skoundrels")
    ]
    assert (model.scores(pa.array(misspelled_texts)) > 0.5).all()
    assert (
        model.scores(pa.array([generate_text(i, i % 90) for i in range(1000, 1200)]))
        < 0.5
    ).all()


def test_rare_insults_get_embeddings_in_large_vocabulary(spark):
    # Random strings simulate a large vocabulary of frequent insults.
    common_insults = " ".join(
        "".join(Random(i).choices(ascii_lowercase, k=10)) for i in range(150)
    )
    texts = [f"{generate_text(i, 60)} {common_insults}" for i in range(30)]
    texts += [generate_toxic_text(i, "scoundrel") for i in range(30, 45)]
    texts += [generate_text(i, 60) for i in range(45, 300)]
    labels_df = create_small_df(
        spark, [(i, int(i < 45)) for i in range(300)], "doc_id long, toxic int"
    )
    large_vocab_model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    _, toxic_hashes = Words.of(pa.array([common_insults, "scoundrel"])).subwords()
    _, clean_hashes = Words.of(pa.array(texts[45:])).subwords()
    toxic_only_hashes = set(toxic_hashes) - set(clean_hashes)
    assert (
        len(toxic_only_hashes & set(large_vocab_model.subwords))
        == len(toxic_only_hashes)
        > 5000
    )
    clean_score, toxic_score = large_vocab_model.scores(
        pa.array([generate_text(1000, 60), generate_toxic_text(1000, "scoundrel")])
    )
    assert clean_score < 0.5 < toxic_score


def test_long_text_is_not_truncated(model):
    clean_text = generate_text("long", 40_000)
    clean_score, toxic_score = model.scores(
        pa.array([clean_text, clean_text + " blockhead" * 2000])
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_and_kept_unchanged(spark, model):
    clean_df = documents(spark, make_edge_case_documents())
    assert all(
        0 < row.score < 0.5 for row in add_toxicity_score(clean_df, model).collect()
    )
    mixed_df = documents(
        spark,
        [*make_edge_case_documents(), (None, generate_toxic_text(5, "blockhead"))],
    )
    filtered_df = drop_toxic(mixed_df, model)
    assert collect_multiset(filtered_df, "*") == collect_multiset(clean_df, "*")
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_model_fitted_on_empty_data_flags_nothing(spark):
    empty_model = fit_toxicity(
        documents(spark, []), create_small_df(spark, [], "doc_id long, toxic int")
    )
    assert (empty_model.scores(pa.array([None, "blockhead"])) < 0.5).all()
    assert (empty_model.scores(pa.array([""])) < 0.5).all()
    assert add_toxicity_score(documents(spark, []), empty_model).collect() == []
