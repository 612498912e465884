"""Two sources of labelled pages (``html`` and main ``text`` columns) for use when no manual labels are available."""

from __future__ import annotations

import random
import string
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.llm.corpus import text_or_empty
from flowloom.llm.html.blocks import FEATURE_FLAGS, extract_leaf_blocks

_SENTENCE_ENDINGS = (*["."] * 12, "?", "!", "", "", "", " ©")
_BOILERPLATE_INSERTS = (
    ("", "ad"),
    ("aside", "related"),
    ("form", "newsletter"),
    ("", "share"),
    ("p hidden", "popup"),
)


def labelled_by_landmarks(pages: DataFrame, sample_pages: int = 300) -> DataFrame:
    """Sample about ``sample_pages`` pages by hash and label each with the text inside its article landmark.

    A page without an article landmark gets a null ``text``, which training skips.
    """

    @F.arrow_udf("string")
    def extract_article_text(html_array: pa.Array) -> pa.Array:
        blocks = (zip(*extract_leaf_blocks(html.as_py())) for html in html_array)
        lines = (
            [text for text, features in page if features & FEATURE_FLAGS["in_article"]]
            for page in blocks
        )
        return pa.array(["\n".join(texts) or None for texts in lines], pa.string())

    num_buckets = max(1, pages.count() // sample_pages)
    sampled_pages = pages.filter(F.pmod(F.xxhash64("html"), F.lit(num_buckets)) == 0)
    unique_pages = sampled_pages.select(
        F.make_valid_utf8(text_or_empty("html")).alias("html")
    ).distinct()
    return unique_pages.withColumn("text", extract_article_text("html"))


class _SyntheticPageBuilder:
    """Builds one synthetic page from semantic elements and divs with descriptive or generic class names."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._semantic_odds, self._named_odds = rng.choices([0, 0.5, 1], k=2)
        self._main_text: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._chance.choices(
            range(2, 10), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _prose(self) -> str:
        return self._words(
            1, self._chance.choice([4, 15, 40, 90])
        ) + self._chance.choice(_SENTENCE_ENDINGS)

    def _links(self) -> str:
        word_limits = [
            self._chance.choice([2, 7]) for _ in range(self._chance.randint(2, 6))
        ]
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>' for max_words in word_limits
        ]
        return self._chance.choice(
            [
                " | ".join(links),
                f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>",
            ]
        )

    def _part(
        self,
        tag: str,
        class_name: str,
        content: str,
        probability: float = 1.0,
        always_named: bool = False,
    ) -> str:
        if self._chance.random() > probability:
            return ""
        if tag and self._chance.random() < self._semantic_odds:
            return f"<{tag}>{content}</{tag.split()[0]}>"
        is_named = always_named or self._chance.random() < self._named_odds
        return f'<div class="{class_name if is_named else "x"}">{content}</div>'

    def _main_block(self, tags: str, text: str) -> str:
        self._main_text.append(text)
        head, space, tail = text.partition(" ")
        html = self._chance.choices(
            [text, f'<a href="/">{head}</a>{space}{tail}', f"<a>{text}</a>"], [16, 4, 1]
        )[0]
        for tag in reversed(tags.split()):
            html = f"<{tag}>{html}</{tag}>"
        return html

    def _article(self) -> tuple[str, str]:
        """Return the title and body HTML. Boilerplate between paragraphs is always identifiable by tag or class."""
        paragraph_tag = self._chance.choice(["p", "p", "p", "div"])
        title_tag = self._chance.choices(["h1", "h2", ""], [8, 1, 1])[0]
        title, blocks = (
            title_tag and self._main_block(title_tag, self._words(1, 10)),
            [],
        )
        for _ in range(self._chance.choice([1, 2, 4, 6, 9, 14])):
            blocks.append(self._main_block(paragraph_tag, self._prose()))
            if self._chance.random() < 0.3:
                tags = self._chance.choice(
                    ["h2", "ul li", "ul li", "table tr td", "blockquote", "pre"]
                )
                blocks += [
                    self._main_block(tags, self._words(1, 9))
                    for _ in range(self._chance.randint(1, 3))
                ]
            tag, class_name = self._chance.choice(_BOILERPLATE_INSERTS)
            boilerplate = self._chance.choice(
                [f"<p>{self._prose()}</p>", self._prose()]
            )
            blocks.append(
                self._part(tag, class_name, boilerplate, 0.15, always_named=True)
            )
        bounds = [
            0,
            *sorted(
                self._chance.choices(
                    range(len(blocks)), k=self._chance.choice([0, 0, 1, 3])
                )
            ),
            len(blocks),
        ]
        wrapper = self._chance.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        return title, "".join(
            wrapper.format("".join(blocks[start:stop]))
            for start, stop in pairwise(bounds)
        )

    def _comments(self) -> str:
        author_tag = self._chance.choice(["b", "span", "div"])
        reply_link = self._chance.choice(["", "<a>reply</a>"])
        comments = (
            f"<{author_tag}>{self._words(1, 3)}</{author_tag}><{tag}>{self._prose()}</{tag}>{reply_link}"
            for tag in self._chance.choices(
                ["p", "p", "p", "div", "blockquote"], k=self._chance.randint(1, 7)
            )
        )
        heading = self._chance.choice(["", f"<h3>{self._words(1, 3)}</h3>"])
        return self._part(
            "",
            "comments",
            heading + "".join(self._part("", "comment", text) for text in comments),
            0.5,
        )

    def _main_column(self) -> str:
        (title, body), comments = self._article(), self._comments()
        layouts = [
            self._part("article", "post", title + body),
            self._part("", "post", title + body),
            title + self._part("article", "post", body),
        ]
        column = self._chance.choices(layouts, [4, 1, 1])[0] + comments
        return self._part("main", "main", column, 0.7) or column

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        part = self._part
        words = self._words
        choice = self._chance.choice
        sidebar = part(
            "aside",
            "sidebar",
            f"<h3>{words(1, 3)}</h3><p>{words(3, 25)}.</p>{self._links()}",
            0.6,
        )
        columns = self._chance.sample([self._main_column(), sidebar], 2)
        site_name = choice(["<a>{}</a>", "<h1>{}</h1>", "{}"]).format(words(1, 3))
        parts = [
            part(
                "",
                "cookie-notice",
                f"<p>{words(6, 25)}.</p><button>{words(1, 2)}</button>",
                0.4,
            ),
            part(
                "header",
                "header",
                site_name + choice(["", f"<p>{words(2, 8)}</p>", self._links()]),
                0.7,
            ),
            part("nav", "menu", self._links(), 0.9),
            part("", "ad", f"{words(3, 15)}.", 0.4),
            *choice([columns, columns, [part("", "content", "".join(columns))]]),
            part(
                "footer",
                "footer",
                f"{choice(['', self._links()])}<p>{choice(['', '&copy;'])} {words(2, 14)}.</p>",
                0.9,
            ),
        ]
        wrapper = self._chance.choices(
            ["{}", "<table><tr><td>{}</td></tr></table>"], [6, 1]
        )[0]
        return (
            f"<html><body>{''.join(map(wrapper.format, parts))}</body></html>",
            "\n".join(self._main_text),
        )


def labelled_layouts(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages in common layouts with filler text, to train for pages with little semantic markup."""
    rng = random.Random(seed)
    html, text = zip(*(_SyntheticPageBuilder(rng).page() for _ in range(count)))
    return spark.createDataFrame(pa.table({"html": html, "text": text}))
