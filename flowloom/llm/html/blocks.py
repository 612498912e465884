"""Parse an HTML page into a sequence of leaf blocks, each with its text and a feature bitmask.

Like a browser, the parser tolerates malformed HTML: unclosed elements end with their parent, unmatched end tags are
ignored, and the input may be truncated anywhere. It runs in linear time without recursion, at any nesting depth.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from flowloom.llm.html.markup import (
    BOILERPLATE_MASK,
    INLINE_TAGS,
    MARKUP_FLAGS,
    VOID_TAGS,
    get_element_flags,
)

_LENGTH_BUCKET_EDGES = (12, 30, 80, 200)
_TEXT_FEATURES = (
    *(f"length_{bucket}" for bucket in range(5)),
    "some_links",
    "mostly_links",
    "sentence",
    "copyright",
)
_POSITION_FEATURES = (
    *(
        "furniture",
        "in_article",
        "in_main",
        "beside_landmark",
        "in_fullest_box",
        "in_card",
        "before_card",
    ),
    *("lead_title", "in_title_box", "before_title", "after_title_box"),
)
FEATURE_FLAGS = MARKUP_FLAGS | {
    name: 1 << bit
    for bit, name in enumerate(_TEXT_FEATURES + _POSITION_FEATURES, len(MARKUP_FLAGS))
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TEXT_AND_TAG_RE = re.compile(
    r"((?:[^<]++|<(?![a-z!?/]))*+)"
    r"(?:<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|svg)(?=[\s>/])(?:[^>]*+(?<=/)>|.*?(?:</\2\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[^>]*+>?|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_IGNORED_TAGS = frozenset(["", "html", "head", "body"])
_CONTAINER_TAGS = frozenset(
    ["div", "section", "article", "main", "td", "center", "form"]
)
_WRAPPED_CHARS = 200

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
_LANDMARK_MASK = MARKUP_FLAGS["article"] | MARKUP_FLAGS["main"]
_PROSE_MASK = (
    MARKUP_FLAGS["title"]
    | MARKUP_FLAGS["heading"]
    | MARKUP_FLAGS["paragraph"]
    | MARKUP_FLAGS["list"]
    | MARKUP_FLAGS["quotation"]
)


@dataclass
class _Container:
    """An element spanning blocks ``first`` to ``stop``; ``chars`` is the plain text length of its own paragraphs."""

    start_tag: tuple[str, str]
    marks: int
    first: int
    stop: int | None = None
    chars: int = 0


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    ``marks`` holds its own and inherited flags, ``around`` is the enclosing container, ``box`` is its own container
    (or ``around`` if it is not one), and ``block_depth`` is the stack index of the nearest block-level element.
    """

    tag: str
    marks: int
    around: _Container
    box: _Container
    block_depth: int


class _PageParser:
    """Parses a page into blocks. Elements whose start tag is in ``wrappers`` have their boilerplate flags cleared."""

    def __init__(self, html: str, wrappers: Collection[tuple[str, str]] = ()) -> None:
        self.texts: list[str] = []
        self.features: list[int] = []
        self.plain_chars: list[int] = []
        self.boxes = [_Container(("", ""), 0, 0)]
        self._open = [_OpenElement("", 0, self.boxes[0], self.boxes[0], 0)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, int]] = []
        self._known_marks = {
            start_tag: get_element_flags(*start_tag) & ~BOILERPLATE_MASK
            for start_tag in wrappers
        }
        for text, _, closing, tag, attributes in _TEXT_AND_TAG_RE.findall(html):
            if text:
                self._runs.append((unescape(text), self._open[-1].marks))
            tag = tag.lower()
            if tag in _IGNORED_TAGS:
                continue
            if self._runs and tag not in INLINE_TAGS:
                self._end_block()
            if closing:
                while self._open_tags[tag] and self._pop() != tag:
                    pass
            elif tag not in VOID_TAGS:
                self._push(tag, attributes)
        self._end_block()

    def wrappers(self) -> set[tuple[str, str]]:
        """Return start tags of apparent boilerplate that holds a title and most of the text, e.g. a page-wide form."""
        cum_chars = [0, *accumulate(map(len, self.texts))]
        cum_titles = [
            0,
            *accumulate(features & MARKUP_FLAGS["title"] for features in self.features),
        ]
        spans = (
            (
                container,
                container.first,
                -1 if container.stop is None else container.stop,
            )
            for container in self.boxes
            if container.marks & BOILERPLATE_MASK
        )
        return {
            container.start_tag
            for container, start, stop in spans
            if cum_titles[start] < cum_titles[stop]
            and cum_chars[stop] - cum_chars[start]
            > max(_WRAPPED_CHARS, cum_chars[-1] / 2)
        }

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.box is not element.around:
            element.box.stop = len(self.texts)
        return element.tag

    def _push(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        while is_block:
            depth = self._open[-1].block_depth
            unclosed_tag = self._open[depth].tag
            if unclosed_tag != "p" and tag not in _IMPLIED_END_TAGS.get(
                unclosed_tag, ()
            ):
                break
            while len(self._open) > depth:
                self._pop()
        if (flags := self._known_marks.get((tag, attributes))) is None:
            flags = self._known_marks[tag, attributes] = get_element_flags(
                tag, attributes
            )
        _, inherited_flags, _, parent, block_depth = self._open[-1]
        if flags & MARKUP_FLAGS["main"]:
            inherited_flags &= ~BOILERPLATE_MASK
        if inherited_flags & _LANDMARK_MASK and (
            tag == "header" or flags & MARKUP_FLAGS["named_content"]
        ):
            flags &= ~MARKUP_FLAGS["header"]
        container = parent
        if tag in _CONTAINER_TAGS:
            container = _Container((tag, attributes), flags, len(self.texts))
            self.boxes.append(container)
        self._open.append(
            _OpenElement(
                tag,
                inherited_flags | flags,
                parent,
                container,
                len(self._open) if is_block else block_depth,
            )
        )
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        text = " ".join("".join([run for run, _ in runs]).split())
        if not text:
            return
        features, link_chars = -1, 0
        for run, flags in runs:
            if not run.isspace():
                features &= flags
                link_chars += len(run) if flags & MARKUP_FLAGS["link"] else 0
        plain_chars = (
            0 if features & BOILERPLATE_MASK else max(len(text) - link_chars, 1)
        )
        self._open[self._open[-1].block_depth].around.chars += plain_chars
        self.texts.append(text)
        self.plain_chars.append(plain_chars)
        self.features.append(
            features
            | FEATURE_FLAGS["length_0"] << bisect(_LENGTH_BUCKET_EDGES, len(text))
            | FEATURE_FLAGS["some_links"] * (link_chars > 0)
            | FEATURE_FLAGS["mostly_links"] * (2 * link_chars > len(text))
            | FEATURE_FLAGS["sentence"] * (text[-1] in ".!?…。")
            | FEATURE_FLAGS["copyright"] * ("©" in text)
            | FEATURE_FLAGS["furniture"] * (not plain_chars)
        )


def _iter_position_features(page: _PageParser) -> Iterator[tuple[str, range]]:
    """Yield the name of each positional feature with a range of blocks it applies to.

    The *landmark* is the article (or, failing that, the main element) with the most plain text. The *fullest box* is
    the container with the most plain text in its own paragraphs. A *card* is a small container that starts with a
    short label, such as a user comment. The *lead title* is the last title up to the start of the fullest box, and
    the *title box* is the smallest container that holds both that title and other text.
    """
    all_blocks = range(len(page.texts))
    cum_chars = [0, *accumulate(page.plain_chars)]

    def count_plain_chars(blocks: range) -> int:
        return cum_chars[blocks.stop] - cum_chars[blocks.start]

    non_empty = [
        (container, blocks)
        for container in page.boxes
        if count_plain_chars(blocks := all_blocks[container.first : container.stop])
    ]
    if not non_empty:
        return
    articles, mains = (
        [
            blocks
            for container, blocks in non_empty
            if container.marks & MARKUP_FLAGS[flag]
        ]
        for flag in ("article", "main")
    )
    if landmark_blocks := max(articles or mains, key=count_plain_chars, default=None):
        yield "in_article" if articles else "in_main", landmark_blocks
        yield "beside_landmark", all_blocks[: landmark_blocks.start]
        yield "beside_landmark", all_blocks[landmark_blocks.stop :]
    for _, blocks in non_empty:
        if (
            2 <= len(blocks) <= 4
            and len(page.texts[blocks.start]) < 40
            and not page.features[blocks.start] & _PROSE_MASK
        ):
            yield "in_card", blocks
            yield "before_card", all_blocks[: blocks.start][-1:]

    _, content_blocks = max(non_empty, key=lambda entry: entry[0].chars)
    yield "in_fullest_box", content_blocks
    if titles := [
        block
        for block in all_blocks
        if page.features[block] & MARKUP_FLAGS["title"] and page.plain_chars[block]
    ]:
        title_idx = titles[max(bisect(titles, content_blocks.start) - 1, 0)]
        ancestor_ranges = (
            blocks for _, blocks in reversed(non_empty) if title_idx in blocks
        )
        title_container_blocks = next(
            (
                blocks
                for blocks in ancestor_ranges
                if count_plain_chars(blocks) > page.plain_chars[title_idx]
            ),
            all_blocks,
        )
        yield "lead_title", all_blocks[title_idx : title_idx + 1]
        yield "before_title", all_blocks[:title_idx]
        yield "in_title_box", title_container_blocks
        yield "after_title_box", all_blocks[title_container_blocks.stop :]


def extract_leaf_blocks(html: str) -> tuple[list[str], list[int]]:
    """Return the text and ``FEATURE_FLAGS`` bitmask of each block with visible text, in document order.

    Character references are decoded, whitespace is collapsed, and ``<br>`` ends a block.
    """
    page = _PageParser(html)
    if wrappers := page.wrappers():
        page = _PageParser(html, wrappers)
    for feature, blocks in _iter_position_features(page):
        for block in blocks:
            if page.plain_chars[block]:
                page.features[block] |= FEATURE_FLAGS[feature]
    return page.texts, page.features
