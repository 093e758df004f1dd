"""Tests for HTML block parsing, LSTM gradients and main text extraction from unseen layouts.

All pages are synthetic.
"""

from itertools import compress

import numpy as np
import pytest

from labelmend.core.frames import create_small_df
from labelmend.llm.html_blocks import BOILERPLATE_MASK, ROLE_BITS, leaf_blocks
from labelmend.llm.html_examples import generate_training_examples
from labelmend.llm.lstm import BiLstm
from labelmend.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    label_blocks,
    train,
)
from tests.llm.corpus import collect_multiset, get_executed_plan, generate_text

NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/us'>About us</a></ul>"
TRAINING_LAYOUT = (
    f"<nav>{NAV_LINKS}</nav><article>{{article}}</article><footer>{{other}}</footer>"
)
UNSEEN_LAYOUTS = [
    f"""<body class="has-sidebar"><header><h1>Site</h1>{NAV_LINKS}</header>
    <div id="cookie-banner"><p>{{other}}</p><button>Accept</button></div>
    <main><article>{{article}}<div class="share-bar">{NAV_LINKS}</div></article>
    <section id="comments"><article><p>{{other}}</p></article></section></main>
    <aside><h3>More</h3><p>{{other}}</p></aside><form><label>Mail</label></form>""",
    f"""<div class="mainMenu">{NAV_LINKS}</div><div class="wrap"><div class="entry-content">{{article}}
    <div class="ad-slot">{{other}}</div></div><div class="sidebar"><p>{{other}}</div></div>""",
    f"<div>{NAV_LINKS}</div><div class='x1'>{{article}}</div><div>{NAV_LINKS}</div>",
]


def page(layout, seed, paragraphs=5):
    title, *body = [
        generate_text((seed, i), 3 + (seed + 17 * i) % 60)
        for i in range(paragraphs + 1)
    ]
    article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in body)
    return layout.format(article=article, other=generate_text(-seed, 25)), "\n".join(
        [title, *body]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(page(TRAINING_LAYOUT, seed)[0],) for seed in range(40)] + [(None,), ("",)]
    return fit_block_labeller(create_small_df(spark, rows, "html string"))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b> c<br>d<p>e", ["ab c d", "e"]),
        ("<P> a\n\t b&nbsp;&amp;lt; &#233;&copy </P>tail", ["a b &lt; é©", "tail"]),
        (
            "<script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c<title>t</title>",
            ["ac"],
        ),
        ("<div title='a>b'>1 < 2</div></span></div>3", ["1 < 2", "3"]),
        ("<!DOCTYPE html><svg a='1'/>a<script>never closed", ["a"]),
        ("a&#" + "9" * 5000 + ";<div", ["a�"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "references", "invisible", "broken", "unclosed", "overlong", "deep"],
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_role_is_scoped_to_its_element():
    html = "<ul><li class='Ad'>a<li>b</ul><div id=topAds><p>c</div>d<p class=shadow>e"
    blocks = leaf_blocks(html)
    assert [block.text for block in blocks if block.path & ROLE_BITS["advert"]] == [
        "a",
        "c",
    ]


def test_page_level_wrappers_are_not_marked_as_boilerplate():
    html = "<form><nav>a</nav><div class='row has-sidebar'><article>b</article></div></form>"
    assert [
        block.text for block in leaf_blocks(html) if not block.path & BOILERPLATE_MASK
    ] == ["b"]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    page_offsets = np.array([0, 2, 2, 7, 8])
    features = rng.normal(size=(8, 5)) * 10
    labels = rng.integers(2, size=8)
    model = BiLstm(*(param.astype(float) for param in BiLstm.initial(5, 4, 3)))

    def compute_loss(weights):
        logits = weights.logits(features @ weights.embedding, page_offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in model.gradient(features, page_offsets, labels)._asdict().items():
        delta = rng.normal(size=grad.shape) * 1e-6
        model_plus, model_minus = (
            model._replace(**{name: getattr(model, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-5)


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    model = BiLstm.initial(1, 4, 3)
    page_offsets = np.array([0, 3, 5])
    embeddings = np.ones((5, 4), np.float32)
    original_logits = model.logits(embeddings, page_offsets)
    embeddings[1] = -1
    assert (model.logits(embeddings, page_offsets) != original_logits).tolist() == [
        True
    ] * 3 + [False] * 2


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS, ids=["tags", "classes", "unmarked"])
def test_extracts_main_text_from_unseen_layouts(model, layout):
    html_pages, expected = zip(*(page(layout, seed) for seed in range(100, 140)))
    parsed_pages = list(map(leaf_blocks, html_pages))
    content_blocks = map(compress, parsed_pages, label_blocks(model, parsed_pages))
    texts = ["\n".join(block.text for block in blocks) for blocks in content_blocks]
    assert np.mean(np.equal(texts, expected)) >= 0.95


def test_learns_from_dom_nesting_when_site_declares_no_roles():
    layout = f"""<div>{NAV_LINKS}</div><div>{{other}}</div><div><div>{{article}}</div>
    <div><div><b>al</b><p>{{other}}</div><div><b>bo</b><p>{{other}}</div></div></div><p>{{other}}"""
    html_pages, expected = zip(
        *(page(layout, seed, 2 + seed % 6) for seed in range(80))
    )
    parsed_pages = list(map(leaf_blocks, html_pages))
    trained_model = train(
        list(generate_training_examples(parsed_pages[:40], 400)), steps=200
    )
    content_blocks = map(
        compress, parsed_pages[40:], label_blocks(trained_model, parsed_pages[40:])
    )
    assert (
        tuple("\n".join(block.text for block in blocks) for blocks in content_blocks)
        == expected[40:]
    )


def test_extracts_text_from_edge_case_pages_without_shuffle(spark, model):
    rows = [page(TRAINING_LAYOUT, 200)] * 2 + [
        page(TRAINING_LAYOUT, 201, paragraphs=3000)
    ]
    rows += [
        (None, ""),
        ("", ""),
        ("<html></html>", ""),
        (f"<nav>{NAV_LINKS}</nav>", ""),
    ]
    pages_df = create_small_df(
        spark, [(html, "earlier") for html, _ in rows], "html string, text string"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert collect_multiset(extracted_df, "*") == collect_multiset(rows)
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_small_df(spark, [], "html string")
    assert (
        extract_main_text(
            pages_df, fit_block_labeller(pages_df, max_pages=10)
        ).collect()
        == []
    )
