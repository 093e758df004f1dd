"""Parse possibly malformed HTML into leaf text blocks, each with its ancestor tag path.

A path is a bitmask encoding the roles its elements declare, the block's own tag, and the hashed
tags and class words of all its elements. Its size is fixed regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from html import unescape
from operator import and_, or_
from typing import NamedTuple
from zlib import crc32

# Maps each role to the tags and the class, id or role attribute keywords that declare it.
ROLES = {
    "article": ("article", "article articlebody post entry story prose"),
    "main": ("main", "main content"),
    "header": ("header", "header masthead topbar banner logo"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc",
    ),
    "footer": ("footer", "footer foot contentinfo copyright colophon legal"),
    "sidebar": (
        "aside",
        "aside sidebar side rail widget complementary related recommended",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert modal popup dialog disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    ),
    "form": (
        "form fieldset button label",
        "form search login signup subscribe newsletter",
    ),
    "comments": ("", "comment comments reply replies respond discussion"),
    "sharing": ("", "share sharing social"),
    "hidden": ("head", "hidden"),
}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(ROLES)}
CONTENT_ROLES = ("article", "main")
CONTENT_MASK = sum(ROLE_BITS[role] for role in CONTENT_ROLES)
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - CONTENT_MASK
LEAF_TAGS = "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption div".split()
LEAF_BITS = {tag: 1 << bit for bit, tag in enumerate(LEAF_TAGS, len(ROLES))}
PATH_BITS = 96

_FIRST_HASHED_BIT = len(ROLES) + len(LEAF_TAGS)
_TAG_ROLES = {
    tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_WORD_ROLES = {
    word: ROLE_BITS[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}

# Standard HTML inline elements and void elements (which never have content).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed frame hr input link meta param track".split()
)
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}
_CLOSED_BY_ANY_TAG = {"p", "head"}

_NON_TEXT_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|object|audio|video"
)
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_NON_TEXT_TAGS_PATTERN})(?=[\s>])"
    rf"{_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_LAYOUT_CLASS_RE = re.compile(r"\b(?:has|with|no)[-_]\S*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I
)
# Longer than any valid code point; Python's int() raises on strings with thousands of digits.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A text block nested in ``depth`` elements, of which the innermost ``opened`` started after
    the previous block. ``link_share`` is the fraction of the text inside links (link density).
    """

    text: str
    path: int
    depth: int
    opened: int
    link_share: float


def leaf_blocks(html: str) -> list[Block]:
    """Extract the text between block tags, decoding entities and normalizing whitespace.

    Comments, scripts, styles and embedded media are skipped. Line breaks count as whitespace.
    """
    blocks = []
    stack = [("", 0)]
    open_tags = Counter()
    parts = _MARKUP_RE.split(html.removeprefix("\ufeff"))
    text_parts = [parts[0]]
    link_chars = 0
    in_link = False
    shared_depth = 0
    for tag, attributes, text in [
        *zip(parts[2::4], parts[3::4], parts[4::4]),
        ("hr", "", ""),
    ]:
        tag = tag.lower() if tag else "span"
        name = tag.removeprefix("/")
        if name in _INLINE_TAGS:
            in_link = tag == "a" or (in_link and tag != "/a")
            text = f" {text}" if name == "br" else text
        else:
            raw_text = "".join(text_parts)
            if cleaned := raw_text and _normalize_whitespace(raw_text):
                leaf_tag, path = stack[-1]
                path |= LEAF_BITS.get(leaf_tag, LEAF_BITS["div"])
                opened = len(stack) - shared_depth
                shared_depth = len(stack)
                blocks.append(
                    Block(cleaned, path, len(stack), opened, link_chars / len(raw_text))
                )
            text_parts, link_chars = [], 0
            if tag == name:
                shared_depth = min(
                    shared_depth, _open_element(stack, open_tags, name, attributes)
                )
            elif open_tags[name]:
                in_link = False
                while _close_element(stack, open_tags) != name:
                    continue
                shared_depth = min(shared_depth, len(stack))
        text_parts.append(text)
        link_chars += in_link * len(text)
    return _strip_page_wide_roles(blocks)


def _strip_page_wide_roles(blocks: list[Block]) -> list[Block]:
    """Clear boilerplate roles shared by all blocks, if the page has an article or main region.

    Such roles, for example a form that wraps the whole page, carry no signal.
    """
    paths = [block.path for block in blocks]
    page_wide_roles = reduce(and_, paths, BOILERPLATE_MASK)
    if not page_wide_roles or not reduce(or_, paths, 0) & CONTENT_MASK:
        return blocks
    return [block._replace(path=block.path & ~page_wide_roles) for block in blocks]


def _normalize_whitespace(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
    return " ".join(text.split())


def _open_element(
    stack: list[tuple[str, int]], open_tags: Counter, name: str, attributes: str
) -> int:
    """Handle a start tag and return the number of previously opened elements that remain open."""
    if (
        name in _VOID_TAGS
        or attributes.endswith(('"/', "'/", " /"))
        or attributes == "/"
    ):
        return len(stack)
    while stack[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(name, _CLOSED_BY_ANY_TAG):
        _close_element(stack, open_tags)
    path = stack[-1][1] | (_TAG_ROLES.get(name) or _hash_to_path_bit(name))
    # Classes on page-level elements describe the layout (e.g. "has-sidebar"), not a role.
    if attributes and name not in ("html", "body", "main"):
        attribute_values = _LAYOUT_CLASS_RE.sub(
            "", " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
        )
        for word in _NAME_WORD_RE.findall(attribute_values):
            path |= _WORD_ROLES.get(word.lower()) or _hash_to_path_bit(word)
        if _HIDDEN_ATTRIBUTE_RE.search(attributes):
            path |= ROLE_BITS["hidden"]
    stack.append((name, path))
    open_tags[name] += 1
    return len(stack) - 1


def _close_element(stack: list[tuple[str, int]], open_tags: Counter) -> str:
    name, _ = stack.pop()
    open_tags[name] -= 1
    return name


def _hash_to_path_bit(word: str) -> int:
    return 1 << _FIRST_HASHED_BIT + crc32(word.encode()) % (
        PATH_BITS - _FIRST_HASHED_BIT
    )
