"""Tests for detecting benchmark contamination in documents."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm.alignment import align
from flowloom.llm.decontamination import find_leaks
from tests.llm.brute_force import local_alignment_score
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)

TOKEN_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(TOKEN_LISTS, TOKEN_LISTS), min_size=1, max_size=6))
def test_alignment_matches_reference_implementation(pairs):
    alignments = align(*(pa.array(side) for side in zip(*pairs)))
    for (passage, item), (score, start, end) in zip(pairs, alignments.T, strict=True):
        assert score == local_alignment_score(passage, item)
        assert not score or score == local_alignment_score(passage[start:end], item)


def test_detects_copies_edits_and_excerpts_without_false_positives(any_scale):
    rng = random.Random(1)
    common_prefix = "which of these is".split()
    items = {
        item_id: common_prefix + generate_words(rng, size)
        for item_id, size in enumerate([20, 40, 200, *[15] * 20])
    }

    def embed_in_random_text(words: list[str], words_before: int = 30) -> str:
        return " ".join(
            [*generate_words(rng, words_before), *words, *generate_words(rng, 30)]
        )

    texts = {
        1: embed_in_random_text(items[0]),
        2: embed_in_random_text([f"“{word.upper()}”," for word in items[0]]),
        3: embed_in_random_text(apply_random_edits(rng, items[1], 10)),
        4: embed_in_random_text(items[2][90:110]),
        5: embed_in_random_text(items[3] + items[4] + items[3], words_before=200_000),
        6: embed_in_random_text(common_prefix + items[1][10:15]),
        7: embed_in_random_text(rng.sample(items[1], len(items[1]))),
    }
    rows = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, texts[1]),
        (None, texts[1]),
    ]
    benchmark_rows = [(item_id, " ".join(words)) for item_id, words in items.items()]
    benchmark_rows += [
        (99, benchmark_rows[0][1]),
        benchmark_rows[1],
        (100, None),
        (101, "two words"),
        (None, texts[7]),
    ]
    leaks = sorted(
        find_leaks(
            make_documents_df(any_scale, rows),
            make_benchmark_df(any_scale, benchmark_rows),
        ).collect()
    )
    assert [leak[:2] for leak in leaks] == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 3),
        (5, 4),
    ]
    assert leaks[0][2:] == leaks[1][2:] == (48, 1.0, 30, 54)
    assert (
        0.5 < leaks[2].similarity < 1
        and leaks[3].similarity < 0.2
        and leaks[4].start == 200_000
    )


def test_detects_item_that_dominates_corpus(spark):
    item = "to be or not to be that is it"
    docs_df = make_documents_df(spark, dict.fromkeys(range(20_000), item))
    assert find_leaks(docs_df, make_benchmark_df(spark, {1: item})).count() == 20_000


@pytest.mark.parametrize("family", [17, 4000])
def test_reports_every_item_sharing_a_leaked_passage(any_scale, family):
    rng = random.Random(2)
    passage = generate_words(rng, 40)
    items = {
        n: " ".join([*passage, *(f"own{n}x{position}" for position in range(6))])
        for n in range(family)
    }
    texts = {
        n: " ".join([*generate_words(rng, 30), *passage, *generate_words(rng, 30)])
        for n in (1, 2)
    }
    docs_df = make_documents_df(
        any_scale,
        texts | {3: " ".join(generate_words(rng, 30) + passage[:5])},
        partitions=1,
    )
    leaks = sorted(find_leaks(docs_df, make_benchmark_df(any_scale, items)).collect())
    assert leaks == [
        (doc_id, item_id, 80, 40 / 46, 30, 70) for doc_id in texts for item_id in items
    ]


def test_detects_shared_passage_of_common_words(spark):
    passage = "to be or not to be that is it or is it not"
    items = {
        n: " ".join([passage, *(f"own{n}x{position}" for position in range(20))])
        for n in range(17)
    }
    docs_df = make_documents_df(spark, dict.fromkeys(range(1000), passage))
    assert find_leaks(docs_df, make_benchmark_df(spark, items)).count() == 17 * 1000


def test_very_short_item_requires_full_match(spark):
    benchmark_df = make_benchmark_df(spark, {7: "What is the tallest tree?"})
    texts = {
        1: "so what is the plan for today",
        2: "Quiz: what is the tallest tree",
        3: "she climbed the tallest tree",
    }
    assert find_leaks(make_documents_df(spark, texts), benchmark_df).collect() == [
        (2, 7, 10, 1.0, 1, 6)
    ]


def test_empty_tables(spark):
    texts = {1: "one two three four"}
    assert (
        find_leaks(
            make_documents_df(spark, {}), make_benchmark_df(spark, texts)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, texts), make_benchmark_df(spark, {})
        ).collect()
        == []
    )
