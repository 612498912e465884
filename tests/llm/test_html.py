"""Tests for leaf blocks, the chain CRF and main-text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowloom.llm.html import (
    extract_main_text,
    labelled_by_landmarks,
    labelled_layouts,
    train_extractor,
)
from flowloom.llm.html.blocks import extract_leaf_blocks
from flowloom.llm.html.crf import ChainCrf
from tests.llm.corpora import make_documents_df

LONG_SENTENCE = "A sentence that goes on for a while, as the sentences of an article tend to do, and then ends."
ARTICLE_HTML = f"<h1>The title</h1><p>{LONG_SENTENCE}</p><h2>Part two</h2><ul><li>one<li>two</ul><p>See <a>this</a>. {LONG_SENTENCE}</p>"
MAIN_TEXT = f"The title\n{LONG_SENTENCE}\nPart two\none\ntwo\nSee this. {LONG_SENTENCE}"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Contact</a></ul>"


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows).withColumn("html", F.col("text"))


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(labelled_layouts(spark))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<P>a <b>b</B>c\n&amp;&nbsp;&#x41;&lt;p&gt;<br>d<p> </p>",
            ["a bc & A<p>", "d"],
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script>a<!-- <p>b --><style>p{}</style>c",
            ["ac"],
        ),
        (
            "<p title='a>b' class=it's>1 < 2</div></p><svg/>x<svg><text>y</text></svg>",
            ["1 < 2", "x"],
        ),
        (
            "<!DOCTYPE html><table><tr><td>a<td>b<tr><td>c</table>cut <a href='",
            ["a", "b", "c", "cut"],
        ),
        ("<div><b>" * 50_000 + "deep" + "</i>" * 50_000 + "<!--" * 50_000, ["deep"]),
    ],
    ids=["text", "invisible", "attributes", "unclosed", "deep"],
)
def test_extracts_leaf_blocks(html, blocks):
    assert extract_leaf_blocks(html)[0] == blocks


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    length = 1 + seed % 6
    crf = ChainCrf(rng.normal(size=64), rng.normal(size=(2, 2)))
    features = rng.integers(0, 32, length)
    feature_matrix = features[:, None] >> np.arange(64) & 1
    paths = np.array(list(itertools.product([0, 1], repeat=length)))
    path_weights = np.exp(
        paths @ feature_matrix @ crf.weights
        + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    assert crf.decode(features.tolist()) == paths[path_weights.argmax()].tolist()
    marginals, transitions = crf.expectations(feature_matrix, np.array([length]))
    np.testing.assert_allclose(marginals, path_weights @ paths / path_weights.sum())
    assert transitions[0, 1] == pytest.approx(
        path_weights @ (np.diff(paths) > 0).sum(axis=1) / path_weights.sum()
    )


def test_extracts_main_text_from_handwritten_pages_and_edge_cases(spark, model):
    semantic_html = (
        f"<body class='has-sidebar'><header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div id='cookieBar'><p>{LONG_SENTENCE}</div>"
        f"<main><article>{ARTICLE_HTML}<span class='ad'>Buy.</span><form><label>Mail</label></form><p hidden>x</article>"
        f"<section id='comments'><article><p>{LONG_SENTENCE * 9}</article></section></main><aside>{LONG_SENTENCE}</aside><footer>Us"
    )
    css_class_html = f"<div class='top-menu'>{MENU_HTML}</div><div class='story'>{ARTICLE_HTML}</div><div class='comments'><p>{LONG_SENTENCE}</div>"
    plain_div_html = f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>&copy; Us</p></div>"
    header_html = f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}<footer>Tags</footer></article>"
    wrapped_html = f"<form><div class='content-sidebar-wrap'><div>{ARTICLE_HTML}</div><div id='sidebar'>{LONG_SENTENCE}</div></div></form>"
    table_html = (
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Us</table>"
    )
    expected = dict.fromkeys(
        [
            semantic_html,
            css_class_html,
            plain_div_html,
            header_html,
            wrapped_html,
            table_html,
        ],
        MAIN_TEXT,
    )
    expected |= {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        f"<article>{ARTICLE_HTML * 9000}": "\n".join([MAIN_TEXT] * 9000),
    }
    rows = [*enumerate(expected), (0, semantic_html), (None, css_class_html)]
    results = extract_main_text(make_pages_df(spark, rows), model).collect()
    assert (
        len(results) == len(rows)
        and [row.doc_id for row in results if row.text != expected[row.html]] == []
    )


def test_generalizes_to_unseen_layouts(spark, model):
    holdout_df = labelled_layouts(spark, 300, seed=1).withColumn("truth", F.col("text"))
    results = extract_main_text(holdout_df, model).collect()
    line_sets = [
        (set(row.text.split("\n")), set(row.truth.split("\n"))) for row in results
    ]
    assert sum(len(actual ^ expected) for actual, expected in line_sets) < 0.04 * sum(
        len(expected) for _, expected in line_sets
    )


def test_labels_only_pages_with_landmarks(spark):
    rows = enumerate(
        [
            f"<p>Outside<article>{ARTICLE_HTML}<aside>no</aside></article>",
            ARTICLE_HTML,
            None,
        ]
    )
    assert {
        row.text for row in labelled_by_landmarks(make_pages_df(spark, rows)).collect()
    } == {MAIN_TEXT, None}


def test_empty_table(spark, model):
    assert extract_main_text(make_pages_df(spark, {}), model).collect() == []
    with pytest.raises(ValueError, match="no text to learn from"):
        train_extractor(labelled_by_landmarks(make_pages_df(spark, {})))
