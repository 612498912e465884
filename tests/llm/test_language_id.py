"""Tests for language identification by cross-parsing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowloom.llm.language_id import (
    count_phrases,
    build_suffix_automaton,
    train_language_model,
    with_language,
)
from tests.llm.brute_force import phrase_count
from tests.llm.corpora import make_documents_df

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi na tu", "bb": "ber sch ung ein tä", "cc": "ко ла ми ны ту"}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    rows += rows[:1] * 40 + [
        (None, "aa"),
        ("123", "dd"),
        (generate_text("bb", 60), None),
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_texts=10)


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=40))
def test_suffix_automaton_finds_longest_matches(reference, text):
    segment = np.frombuffer(text.encode().ljust(45, b"\0"), np.uint8)[:, None]
    edges = build_suffix_automaton(reference.encode())
    assert edges[:, 2].max() < 2 * len(reference)
    assert count_phrases(edges, segment).tolist() == [
        phrase_count(text.encode(), reference.encode())
    ]


def test_predicts_language_and_handles_edge_cases(spark, model):
    known_language_rows = [(1, generate_text("aa", 20))] * 2 + [
        (2, generate_text("bb", 20).upper()),
        (None, generate_text("cc", 20) + "%"),
    ]
    edge_case_rows = [(4, None), (5, ""), (6, "12 + 3 … 🙂"), (7, "qzx wvj fyq xxpd")]
    docs_df = make_documents_df(spark, known_language_rows + edge_case_rows)
    predictions_df = with_language(docs_df, model)
    assert predictions_df.columns == [
        *(name for name in docs_df.columns if name != "score"),
        "lang_pred",
        "score",
    ]
    rows = sorted(predictions_df.collect(), key=lambda row: row.doc_id or 3)
    assert [row.lang_pred for row in rows[:7]] == [
        "aa",
        "aa",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score, 1) for row in rows] == [1, 1, 1, 1, 0, 0, 0, 0]


def test_predicts_majority_language_of_very_long_text(spark, model):
    text = f"{generate_text('aa', 100_000)} {generate_text('bb', 250_000)}"
    assert (
        with_language(make_documents_df(spark, {1: text}), model).first().lang_pred
        == "bb"
    )


def test_training_ignores_invalid_rows_duplicates_and_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.distinct().repartition(7), sample_texts=10
    )
    assert model.languages == retrained_model.languages == ("aa", "bb", "cc")
    assert all(map(np.array_equal, model.automata, retrained_model.automata))
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled, max_languages=2)


def test_breaks_ties_alphabetically(labelled):
    tied_df = labelled.limit(1).withColumn("lang", F.explode(F.lit(["z", "y"])))
    assert {
        (row.lang_pred, row.score)
        for row in with_language(tied_df, train_language_model(tied_df)).collect()
    } == {("y", 0.5)}


def test_empty_tables(spark, labelled, model):
    assert with_language(make_documents_df(spark, {}), model).collect() == []
    empty_model = train_language_model(labelled.limit(0))
    assert with_language(make_documents_df(spark, {1: "ka"}), empty_model).first()[
        -2:
    ] == ("und", 0)
