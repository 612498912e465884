"""Bit flags that classify an element's text by its tag and attributes, and that its descendants inherit."""

from __future__ import annotations

import re

# Inline (phrasing) elements do not end a block; void elements never have content.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp"
    " small source span strike strong sub sup time tt u var wbr input link meta".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps each flag to the tags and the class, id or role keywords that set it.
_FLAG_RULES = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar",
    ),
    "header": ("header", "header masthead topbar banner"),
    "footer": ("footer", "footer foot contentinfo copyright colophon"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended trending",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe paywall",
    ),
    "comment": ("", "comment comments reply replies respond responses discussion"),
    "social": ("", "share sharing social"),
    "form": ("form fieldset button select textarea label", "form login signup search"),
    "hidden": ("", ""),
    "article": ("article", "articlebody"),
    "main": ("main", ""),
    "named_content": ("", "article main content post entry story prose"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "list": ("li dt dd", ""),
    "table": ("td th caption", ""),
    "quotation": ("blockquote pre figure", ""),
    "link": ("a", ""),
}
MARKUP_FLAGS = {name: 1 << bit for bit, name in enumerate(_FLAG_RULES)}

# All flags listed before "article", which identify the boilerplate around a page's main text.
BOILERPLATE_MASK = MARKUP_FLAGS["article"] - 1

_FLAGS_BY_TAG = {
    tag: MARKUP_FLAGS[name]
    for name, (tags, _) in _FLAG_RULES.items()
    for tag in tags.split()
}
_FLAGS_BY_WORD = {
    word: MARKUP_FLAGS[name]
    for name, (_, words) in _FLAG_RULES.items()
    for word in words.split()
}

# Names containing these words, such as "has-sidebar" or "tag-ads", do not describe the element itself and are ignored.
_QUALIFIERS = frozenset(["has", "with", "no", "and", "tag", "category"])

_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def get_element_flags(tag: str, attribute_text: str) -> int:
    """Return the bitmask of flags that an element applies to all of its content."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attribute_text)
    }
    flags = _FLAGS_BY_TAG.get(tag, 0)
    if attributes.get("role") in ("article", "main"):
        flags |= MARKUP_FLAGS[attributes["role"]]
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        flags |= MARKUP_FLAGS["hidden"]
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        words = [name.lower(), *map(str.lower, _NAME_WORD_RE.findall(name))]
        if _QUALIFIERS.isdisjoint(words):
            for word in words:
                flags |= _FLAGS_BY_WORD.get(word, 0)
    return flags
