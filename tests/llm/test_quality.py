"""Tests for text quality metrics and per-host removal of frequent (boilerplate) lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flowloom.llm.quality import (
    MEASURES,
    QualityConfig,
    clean_documents,
    evaluate_quality,
)
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    generate_corpus_with_duplicates,
)

RULES = QualityConfig(min_words=3, line_documents=3)


def make_documents_with_hosts(spark, rows):
    """Build documents with the host (``source``) set to ``doc_id // 100``, or null for ids 900-999."""
    host = F.nullif(F.floor(F.col("doc_id") / 100), F.lit(9))
    return make_documents_df(spark, rows).withColumn("source", host.cast("string"))


def make_unique_line(doc_id: int) -> str:
    return " ".join(
        "".join(random.Random(doc_id + position / 100).choices("abcdefgh", k=7))
        for position in range(8)
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = dict(enumerate(generate_corpus_with_duplicates(1).values()))
    texts |= {
        -1: " ".join(generate_words(rng, 150_000, 90)),
        -2: "a#\n \na#\n \nA#\na#\r\n<*>|&$%",
        -3: "a b c x a b c a b",
    }
    texts |= {
        -4 - repeats: " ".join(["a"] * repeats + generate_words(rng, 60 - repeats))
        for repeats in (30, 31)
    }
    rows_by_id = {
        row.doc_id: row
        for row in evaluate_quality(make_documents_with_hosts(spark, texts)).collect()
    }
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        assert tuple(row[name] for name in MEASURES) == compute_text_metrics(
            texts[doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert rows_by_id[-34].kept and not rows_by_id[-35].kept


def test_removes_frequent_lines_and_drops_mostly_boilerplate_documents(any_scale):
    footers = [
        "Page 1 of the site",
        "page  22 of the SITE ",
        "\tPage 3\tof the site\r",
        "Page 4 of the site",
    ]
    texts = {
        doc_id: f"{make_unique_line(doc_id)}\n\n{footer}"
        for doc_id, footer in enumerate(footers)
    }
    texts |= {4: f"{footers[0]}\nshort\n{footers[0]}"}
    at_threshold_texts = {
        doc_id: f"{footers[0]}\n{make_unique_line(doc_id)}\n{footers[1]}"
        for doc_id in (100, 101, 102)
    }
    minority_footer_texts = {
        doc_id: make_unique_line(doc_id) + f"\n{footers[0]}" * (doc_id < 204)
        for doc_id in range(200, 220)
    }
    null_host_texts = {
        doc_id: f"{make_unique_line(doc_id)}\n{footers[0]}"
        for doc_id in range(900, 904)
    }
    rows = [
        *(texts | at_threshold_texts | minority_footer_texts | null_host_texts).items(),
        *at_threshold_texts.items(),
    ]
    rows += [(None, footers[0]), (5, None)]
    docs_df = make_documents_with_hosts(any_scale, rows)
    cleaned_df = clean_documents(docs_df, rules=RULES)
    expected = {doc_id: f"{make_unique_line(doc_id)}\n" for doc_id in range(4)}
    expected |= {
        doc_id: make_unique_line(doc_id)
        for doc_id in minority_footer_texts | null_host_texts
    }
    assert cleaned_df.columns == docs_df.columns
    assert sorted(row[:2] for row in cleaned_df.collect()) == sorted(
        (expected | at_threshold_texts).items()
    )


def test_results_are_unaffected_by_unrelated_documents_on_same_host(spark):
    passage = "\n".join(make_unique_line(seed) for seed in range(10_000, 10_008))
    target_texts = {
        doc_id: f"{make_unique_line(doc_id)}\n{passage}" for doc_id in range(6)
    }
    unrelated_texts = {doc_id: make_unique_line(doc_id) for doc_id in range(6, 7000)}

    def collect_target_results(texts: dict[int, str]) -> list:
        docs_df = make_documents_df(spark, texts).withColumn(
            "source", F.lit("one host")
        )
        return sorted(
            evaluate_quality(docs_df)
            .filter(F.col("doc_id").isin(*target_texts))
            .collect()
        )

    baseline = collect_target_results(target_texts)
    assert [(row.base_failed, row.kept, row.removed_lines) for row in baseline] == [
        (False, False, [*range(1, 9)])
    ] * 6
    assert collect_target_results(target_texts | unrelated_texts) == baseline


def test_empty_table(spark):
    assert clean_documents(make_documents_with_hosts(spark, {})).collect() == []
