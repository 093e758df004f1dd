"""Generate weakly labelled block sequences for the HTML labeller from unannotated pages.

Labels are inferred from each page's own markup. To generalize beyond the sampled templates, the
data is augmented by placing page text in random layouts. Roles are also masked in some examples,
so the model must rely on the text, the remaining tags and the neighbouring blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from html import escape
from itertools import cycle, islice
from random import Random

from labelmend.llm.html_blocks import (
    BOILERPLATE_MASK,
    CONTENT_MASK,
    CONTENT_ROLES,
    LEAF_BITS,
    ROLE_BITS,
    ROLES,
    Block,
    leaf_blocks,
)

Example = tuple[list[Block], list[bool]]

_BOILERPLATE_ROLES = [role for role in ROLES if role not in CONTENT_ROLES]
_HEADLINE_MASK = ROLE_BITS["article"] | LEAF_BITS["h1"]
_TITLE_BONUS = 8
_NO_ROLES_FRACTION = 0.3

_TEXT_TEMPLATES = (
    *["<p>{}</p>"] * 8,
    *(f"<{tag}>{{}}</{tag}>" for tag in "h2 h3 h4 h5 h6 div pre blockquote".split()),
    "<blockquote><p>{}</p></blockquote>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<dl><dt>{0}</dt><dd>{0}</dd></dl>",
    "<table><tr><th>{0}</th><td>{0}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
)


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Return whether each block is main content according to the markup.

    Content blocks are the non-boilerplate blocks inside an article or, failing that, a main region.
    If the page marks neither, use the blocks of its densest container that are not mostly links.
    """
    eligible = [
        not block.path & BOILERPLATE_MASK or _is_headline(block) for block in blocks
    ]
    for role in CONTENT_ROLES:
        labels = [
            ok and block.path & ROLE_BITS[role] > 0
            for ok, block in zip(eligible, blocks)
        ]
        if any(labels):
            return labels
    is_text = [ok and block.link_share < 0.5 for ok, block in zip(eligible, blocks)]
    container = _find_densest_container(blocks, is_text)
    return [ok and index in container for index, ok in enumerate(is_text)]


def generate_training_examples(
    pages: Sequence[list[Block]], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples: a quarter from the original pages, the rest synthetic layouts."""
    random = Random(seed)
    generator = _LayoutGenerator(
        [block.text for page in pages for block in page], random
    )
    for index, page in enumerate(islice(cycle(pages), count)):
        blocks = page if index < count // 4 else leaf_blocks(generator.page())
        labels = infer_labels_from_markup(blocks)
        if random.random() < _NO_ROLES_FRACTION:
            blocks = [
                block._replace(path=block.path & ~(CONTENT_MASK | BOILERPLATE_MASK))
                for block in blocks
            ]
        yield blocks, labels


def _find_densest_container(blocks: Sequence[Block], is_text: Sequence[bool]) -> range:
    """Return the block index range of the element with the most text.

    Text in children counts in full and text in grandchildren at half weight. An element that starts
    with or directly follows an ``h1`` gets a score bonus, and its range includes that heading.
    """
    text_weights: Counter[tuple[int, int]] = Counter()
    ancestor_starts: list[int] = []
    for index, block in enumerate(blocks):
        ancestor_starts[block.depth - block.opened :] = [index] * block.opened
        for depth, weight in ((max(block.depth - 1, 1), 2), (block.depth - 2, 1)):
            if depth > 0:
                text_weights[depth, ancestor_starts[depth - 1]] += (
                    weight * is_text[index] * len(block.text)
                )
    titles = {
        i
        for i, block in enumerate(blocks)
        if is_text[i] and block.path & LEAF_BITS["h1"]
    }

    def score(element: tuple[int, int]) -> int:
        return text_weights[element] * (
            _TITLE_BONUS if titles & {element[1], element[1] - 1} else 1
        )

    depth, start = max(text_weights, key=score, default=(0, 0))
    stop = start + 1
    while stop < len(blocks) and blocks[stop].depth - blocks[stop].opened >= depth:
        stop += 1
    return range(start - (start - 1 in titles), stop)


def _is_headline(block: Block) -> bool:
    """Return whether the block is an ``h1`` in an article's header, which counts as content."""
    return (
        block.path & (BOILERPLATE_MASK | _HEADLINE_MASK)
        == ROLE_BITS["header"] | _HEADLINE_MASK
    )


class _LayoutGenerator:
    """Generate random HTML pages from the given texts."""

    def __init__(self, texts: Sequence[str], random: Random) -> None:
        self._texts, self._random = texts, random

    def page(self) -> str:
        random = self._random
        title_template = random.choice(
            ("<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "")
        )
        body = [self._paragraph() for _ in range(random.randint(1, 12))]
        for _ in range(random.choice((0, 0, 1, 2))):
            body.insert(random.randint(0, len(body)), self._clutter())
        body_html = "".join(body)
        html = title_template.format(self._text(12)) + random.choice(
            (body_html, self._wrapped(body_html))
        )
        for role in CONTENT_ROLES:
            html = self._wrapped(html, role if random.random() < 0.6 else None)
            before, after = (self._surroundings() for _ in range(2))
            html = before + html + after
        return f"<html><body>{html}</body></html>"

    def _surroundings(self) -> str:
        builders = (self._clutter,) * 6 + (self._links, self._paragraph)
        return "".join(
            self._random.choice(builders)() for _ in range(self._random.randint(0, 2))
        )

    def _text(self, max_words: int | None = None) -> str:
        words = self._random.choice(self._texts).split()
        return escape(
            " ".join(words[: max_words and self._random.randint(1, max_words)])
        )

    def _paragraph(self) -> str:
        text = self._text(self._random.choice((None, 60, 10)))
        if self._random.random() < 0.15:
            text = f"{self._random.choice((text, text, ''))} <a>{self._text(6)}</a>"
        return self._random.choice(_TEXT_TEMPLATES).format(text)

    def _links(self) -> str:
        links = [f"<a>{self._text(4)}</a>" for _ in range(self._random.randint(1, 5))]
        as_list = f"<ul><li>{'<li>'.join(links)}</ul>"
        as_line = f"<p>{' '.join(links)}</p>"
        return self._random.choice((as_list, as_line))

    def _teaser(self) -> str:
        return self._wrapped(self._text(3) + self._paragraph())

    def _clutter(self) -> str:
        builders = (self._links, self._paragraph, self._teaser, lambda: self._text(30))
        html = "".join(
            self._random.choice(builders)() for _ in range(self._random.randint(1, 3))
        )
        if self._random.random() < 0.15:
            html = self._wrapped(html, self._random.choice(CONTENT_ROLES))
        elif self._random.random() < 0.1:
            html = f"<h1>{self._text(5)}</h1>{html}"
        return self._wrapped(html, self._random.choice(_BOILERPLATE_ROLES))

    def _wrapped(self, html: str, role: str | None = None) -> str:
        """Wrap ``html`` in an element that declares ``role``, if given, by its tag or a class."""
        tags, words = (names.split() for names in ROLES.get(role, ("", "")))
        classes = ["".join(self._random.choices("bcdfghjklm", k=5)) for _ in range(2)]
        classes = classes[: self._random.randint(0, 2)]
        if not tags or self._random.random() < 0.5:
            tags = ("div", "div", "section")
            classes = classes + words[:1]
        tag = self._random.choice(tags)
        return f'<{tag} class="{" ".join(classes)}">{html}</{tag}>'
