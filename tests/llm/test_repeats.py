"""Tests for byte-level and word-level substring deduplication."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm.substring_dedup import compact_paths, remove_repeated_words
from flowloom.llm.suffix_dedup import remove_repeated_bytes
from flowloom.llm.suffix_sort import build_lcp_array, build_suffix_array
from tests.llm.brute_force import without_repeated_bytes, without_repeated_words
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    generate_corpus_with_duplicates,
)


def collect_byte_dedup_results(docs_df, **options):
    rows = remove_repeated_bytes(docs_df, **options).collect()
    assert all(row.n_bytes == row.n_removed + len(row.kept) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_removed, len(row.spans), bytes(row.kept)) for row in rows
    }


def collect_word_dedup_results(docs_df, **options):
    rows = remove_repeated_words(docs_df, **options).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.n_removed, row.text) for row in rows}


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("min_bytes, shard_fragments", [(200, 512), (200, 2), (21, 3)])
def test_byte_dedup_matches_brute_force(any_scale, min_bytes, shard_fragments):
    texts = generate_corpus_with_duplicates(shard_fragments)
    actual = collect_byte_dedup_results(
        make_documents_df(any_scale, texts),
        min_bytes=min_bytes,
        shard_fragments=shard_fragments,
    )
    assert actual == without_repeated_bytes(texts, min_bytes)


@pytest.mark.parametrize(
    "min_words, shard_words", [(50, 50_000), (50, 100), (4, 10), (1, 10)]
)
def test_word_dedup_matches_brute_force(any_scale, min_words, shard_words):
    texts = generate_corpus_with_duplicates(shard_words)
    actual = collect_word_dedup_results(
        make_documents_df(any_scale, texts),
        min_words=min_words,
        shard_words=shard_words,
    )
    assert actual == without_repeated_words(texts, min_words)


def test_repeats_at_minimum_length_boundary(spark):
    rng = random.Random(1)
    exact_text, short_text, split_text = (rng.randbytes(100).hex() for _ in range(3))
    texts = {
        1: f"<{exact_text}>",
        2: f"[{exact_text}]",
        3: f"<{short_text[1:]}>",
        4: f"[{short_text[1:]}]",
        5: "z" * 200,
        6: "y" * 201,
    }
    texts |= {7: split_text[:100], 8: split_text[100:], 9: split_text}
    removed_bytes = {
        doc_id: result[0]
        for doc_id, result in collect_byte_dedup_results(
            make_documents_df(spark, texts, partitions=1)
        ).items()
    }
    assert removed_bytes == {1: 200, 2: 200, 3: 0, 4: 0, 5: 0, 6: 201, 7: 0, 8: 0, 9: 0}


def test_detects_self_overlapping_repeats_at_every_period(spark):
    rng = random.Random(2)
    texts = {
        period: (rng.randbytes(period).hex()[:period] * 201)[: 200 + period]
        for period in range(3, 280)
    }
    assert collect_byte_dedup_results(
        make_documents_df(spark, texts)
    ) == without_repeated_bytes(texts, 200)


def test_very_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    long_doc_words = generate_words(rng, 130_000)
    texts = {
        2: " ".join(long_doc_words),
        1: " ".join(long_doc_words[-60:]),
        3: " ".join(long_doc_words[500:40_000]),
        4: "x" * 300_000,
    }
    assert collect_byte_dedup_results(
        make_documents_df(spark, texts)
    ) == without_repeated_bytes(texts, 200)
    assert collect_word_dedup_results(
        make_documents_df(spark, texts)
    ) == without_repeated_words(texts, 50)


def test_deduplicates_rows_by_doc_id(spark):
    text = " ".join(generate_words(random.Random(4), 80))
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (1, None), (None, text), (2, "a"), (2, "b")]
    )
    assert collect_byte_dedup_results(docs_df) == {
        1: (0, 0, text.encode()),
        2: (0, 0, b"b"),
    }
    assert collect_word_dedup_results(docs_df) == {1: (0, text), 2: (0, "b")}


def test_empty_table(spark):
    assert (
        collect_byte_dedup_results(make_documents_df(spark, {}))
        == collect_word_dedup_results(make_documents_df(spark, {}))
        == {}
    )


def test_compacted_paths_end_where_walks_merge_or_branch(spark):
    walks_by_doc = {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4, 5], 3: [9, 3, 4, 8]}
    steps = [
        (doc_id, 10 * position, 10, edge)
        for doc_id, walk in walks_by_doc.items()
        for position, edge in enumerate(walk)
    ]
    walks_df = spark.createDataFrame(
        steps, "doc_id long, start long, windows int, edge long"
    )
    repeated_edges = [
        (1, 2, True),
        (2, 2, True),
        (3, 3, False),
        (4, 3, True),
        (5, 2, True),
    ]
    edges_df = spark.createDataFrame(
        repeated_edges, "edge long, uses long, one_way_in boolean"
    )
    paths_df = (
        compact_paths(walks_df, edges_df)
        .filter("doc_id > 1")
        .select("doc_id", "path", "start", "windows")
    )
    assert sorted(map(tuple, paths_df.collect())) == [
        (2, 1, 0, 20),
        (2, 3, 20, 20),
        (2, 5, 40, 10),
        (3, 3, 10, 20),
    ]
