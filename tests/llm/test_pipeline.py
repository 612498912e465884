"""Tests for the corpus pipeline and its stages. All text, including the email address, is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpora import make_documents_df
from tests.llm.test_language_id import generate_text
from tests.llm.test_packing import encode_text

BENCHMARK_ITEM = generate_text("aa", 30, seed=99)
CLEAN_TEXTS = {
    doc_id: generate_text("aa", 30_000 if doc_id == 5 else 80, seed=doc_id)
    for doc_id in range(6)
}
TEXTS = CLEAN_TEXTS | {
    10: None,
    11: "",
    12: "".join(random.Random(1).choices("qwxyzvj ", k=400)),
    20: CLEAN_TEXTS[0],
    21: f"{CLEAN_TEXTS[1]} kalomi",
    30: f"{generate_text('aa', 80, seed=30)} {BENCHMARK_ITEM}",
    40: f"{generate_text('aa', 80, seed=40)} ka@example.org",
}
REDACTED_TEXTS = {40: TEXTS[40].replace("ka@example.org", "[EMAIL]")}


def make_corpus_df(spark, rows):
    """Build a corpus DataFrame, leaving ``lang`` null for the gibberish document (id 12)."""
    columns = {
        "lang": F.when(F.col("doc_id") != 12, "aa"),
        "source": F.lit(None).cast("string"),
    }
    return make_documents_df(spark, rows).withColumns(
        columns | {"n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_corpus_df(spark, TEXTS).write.parquet(str(corpus_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_packs_only_clean_and_redacted_documents(spark, data_dir):
    token_counts = dict(
        run(spark, data_dir).groupBy("doc_id").agg(F.sum("length")).collect()
    )
    assert token_counts == {
        doc_id: len(encode_text(text))
        for doc_id, text in (CLEAN_TEXTS | REDACTED_TEXTS).items()
    }


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {10, 11, 12}),
        ("near_duplicates", {20, 21}),
        ("decontamination", {30}),
        ("pii", ()),
    ],
)
def test_each_stage_handles_duplicate_and_null_ids(spark, data_dir, name, dropped):
    edge_case_rows = [(2, CLEAN_TEXTS[2]), (None, CLEAN_TEXTS[3])]
    result_df = dict(STAGES)[name](
        spark, make_corpus_df(spark, [*TEXTS.items(), *edge_case_rows]), data_dir
    )
    texts = TEXTS | REDACTED_TEXTS if name == "pii" else TEXTS
    expected = [
        row for row in texts.items() if row[0] not in dropped
    ] + edge_case_rows * (name == "language_id")
    rows = result_df.collect()
    assert result_df.columns == DOCUMENT_COLUMNS and all(
        row.n_chars == len(row.text) for row in rows if row.text
    )
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)


def test_language_filter_keeps_all_rows_without_labels(spark, data_dir):
    docs_df = make_corpus_df(spark, TEXTS).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert STAGES[0][1](spark, docs_df, data_dir).count() == len(TEXTS)


def test_empty_table(spark, data_dir):
    docs_df = make_corpus_df(spark, {})
    assert all(stage(spark, docs_df, data_dir).collect() == [] for _, stage in STAGES)
