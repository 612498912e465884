"""Tests for the Jaccard similarity join and adaptive prefix filtering."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flowloom.llm import jaccard_join
from flowloom.llm.bundles import assign_buckets, pack_bundles, unpack_bundles
from flowloom.llm.jaccard_join import find_near_duplicate_groups
from flowloom.llm.prefixes import choose_required_matches
from tests.llm.brute_force import (
    cluster_by_jaccard,
    find_similar_pairs,
    build_shingle_sets,
)
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    generate_words,
    generate_corpus_with_duplicates,
)


def collect_clusters(docs_df, **options):
    rows = find_near_duplicate_groups(docs_df, **options).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_clusters_match_brute_force(any_scale):
    texts = generate_corpus_with_duplicates(1)
    assert collect_clusters(make_documents_df(any_scale, texts)) == cluster_by_jaccard(
        texts
    )


def test_edges_and_members_match_brute_force(any_scale, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 8)
    texts = generate_corpus_with_duplicates(6)
    shingle_sets = build_shingle_sets(texts)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    edges_df, members_df = jaccard_join.jaccard_join(
        make_documents_df(any_scale, [*texts.items(), *texts.items(), (None, "one")])
    )
    assert sorted(members_df.collect()) == [
        (n, len(shingle_sets[n]), canonical_ids.get(shingle_sets[n], n))
        for n in sorted(shingle_sets)
    ]
    assert (
        sorted(edges_df.collect())
        == find_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}
        )
        != []
    )


@pytest.mark.parametrize("percent, width", [(50, 2), (90, 1)])
def test_custom_threshold_and_shingle_size(spark, percent, width):
    texts = generate_corpus_with_duplicates(percent)
    actual = collect_clusters(
        make_documents_df(spark, texts), threshold=percent / 100, shingle_words=width
    )
    assert actual == cluster_by_jaccard(texts, percent, width)


def test_clusters_near_duplicates_when_original_is_absent(spark):
    rng = random.Random(2)
    original = generate_words(rng, 150)
    texts = {
        doc_id: " ".join(apply_random_edits(rng, original, rng.randrange(3, 9)))
        for doc_id in range(300)
    }
    assert collect_clusters(make_documents_df(spark, texts)) == cluster_by_jaccard(
        texts
    )


def test_threshold_boundary_case_folding_and_edge_cases(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B\tC d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    rows += [
        (5, "É"),
        (6, "é"),
        (7, None),
        (8, " "),
        (9, " "),
        (10, "é"),
        (10, "é"),
        (10, None),
        (None, "é"),
    ]
    expected = {
        1: (3, 1),
        2: (4, 1),
        3: (2, 3),
        4: (3, 4),
        5: (1, 5),
        6: (1, 6),
        10: (1, 6),
    }
    assert collect_clusters(make_documents_df(spark, rows)) == expected | {
        7: (0, 7),
        8: (0, 8),
        9: (0, 9),
    }


def test_very_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    long_doc_words = generate_words(rng, 150_000)
    texts = {
        1: long_doc_words,
        2: generate_words(rng, 5_000) + long_doc_words[5_000:],
        3: long_doc_words[:100_000] + generate_words(rng, 50_000),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    assert collect_clusters(make_documents_df(spark, texts)) == cluster_by_jaccard(
        texts
    )


def test_empty_table(spark):
    assert collect_clusters(make_documents_df(spark, {})) == {}
    assert all(
        df.isEmpty() for df in jaccard_join.jaccard_join(make_documents_df(spark, {}))
    )


def test_large_near_duplicate_cluster_verifies_few_pairs(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    original = generate_words(rng, 300)
    texts = {
        doc_id: " ".join(apply_random_edits(rng, original, 3)) for doc_id in range(1500)
    }
    assert {
        component_id
        for _, component_id in collect_clusters(
            make_documents_df(spark, texts)
        ).values()
    } == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_extends_prefix_only_when_it_reduces_candidates():
    rare_token_counts = [1] * 20
    frequent_next_token_counts = [1] + [10**6] * 19
    other_doc_counts = np.array(rare_token_counts + frequent_next_token_counts)
    required_matches = choose_required_matches(
        other_doc_counts,
        first=np.array([0, 20]),
        basic=np.array([1, 1]),
        needed=np.array([20, 20]),
    )
    assert required_matches[0] > 1 and required_matches[1] == 1


def test_bundle_round_trip_preserves_all_records():
    keys = np.random.default_rng(5).integers(-(2**63), 2**63, 1000)
    for count in (0, 1, 1000):
        packed = pack_bundles(
            assign_buckets(keys[:count], 7), keys[:count], np.arange(count)
        )
        unpacked_keys, indices = unpack_bundles(pa.table(packed), 2)
        assert (
            sorted(indices) == list(range(count))
            and (unpacked_keys == keys[indices]).all()
        )
