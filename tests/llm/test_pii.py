"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowloom.llm.pii import find_pii, labelled_sentences, redact_pii, train_pii_model
from flowloom.llm.pii.boosting import fit_calibration, fit_trees, sigmoid
from flowloom.llm.pii.candidates import generate_candidates
from tests.llm.brute_force import base_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

CARD = "4111111111111111"
OTHER_CARD = "5500 0000 0000 0004"
HEX = "9f2b7c41d0e8a6355b1c0d9e7f3a2b4c6d8e0f1a"


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(labelled_sentences(spark))


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()é🙂\n_aZ07",
        "a@b.c",
        "@x.y",
        "1.2.3.4",
        "255",
        "256",
        "0000000000001",
        CARD,
        "+1 (555) 555-1234",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.cd+e@f.gh",
        f"{CARD}@1.2.3.4",
        "+44 20 7946 0958 - (",
        "1.2.3.4.5.6.7.8",
        "+3 0569 3090 25904",
    ]
    results = find_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    assert {
        row.doc_id: [span[:3] for span in row.spans if span.base] for row in results
    } == dict(enumerate(map(base_spans, texts)))


def test_model_has_high_precision_and_recall_on_unseen_sentences(spark, model):
    holdout_df = labelled_sentences(spark, 1500, seed=9)
    true_spans, predicted_spans = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (holdout_df, find_pii(holdout_df, model))
    )
    pattern_spans = {
        (row.doc_id, *span)
        for row in holdout_df.collect()
        for span in base_spans(row.text)
    }
    assert len(predicted_spans & true_spans) > 0.97 * len(true_spans) and len(
        predicted_spans - pattern_spans - true_spans
    ) < 0.03 * len(true_spans)


def test_redacts_based_on_format_and_context(any_scale, model):
    expected_redactions = {
        f"é🙂 jo@example.org, 10.0.0.1 and +1 (555) 555-1234. Then {CARD}": "é🙂 [EMAIL], [IP] and [PHONE]. Then [CARD]",
        f"both {CARD} {OTHER_CARD} expired": "both [CARD] [CARD] expired",
        f"{CARD}@example.org wrote": "[EMAIL] wrote",
        "ask jo [at] example [dot] org or (415) 555-0134": "ask [EMAIL] or [PHONE]",
        "call 4155550134, order 4155550134": "call [PHONE], order 4155550134",
        f'token = "{HEX}"': 'token = "[SECRET]"',
        "it is 078-05-1120 at fe80::1ff:fe23:4567:890a": "it is [SSN] at [IP]",
    }
    non_pii_texts = [
        f"commit {HEX}",
        "on 2026-10-05 12:30:00",
        "4111 1111 1111 1112",
        "look at example.com",
        "999.1.1.1",
    ]
    expected = expected_redactions | {
        text: text for text in non_pii_texts + EDGE_CASE_TEXTS
    }
    docs_df = make_documents_df(any_scale, [*enumerate(expected)] * 2 + [(None, CARD)])
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_generates_candidates_regardless_of_digits_elsewhere_in_text(spark):
    values = [
        "Jane At Example Dot Com",
        "jane AT example dOt org",
        "jane at example.org",
        "dead:beef::cafe",
    ]
    texts = [
        f"Contact {value}{suffix}" for suffix in ("", ", room 7") for value in values
    ]
    candidates = (
        generate_candidates(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", "value")
        .collect()
    )
    assert sorted(candidates) == list(enumerate(values * 2))


def test_redacts_very_long_and_adversarial_texts(spark, model):
    adversarial_texts = [
        "7" * 300_000,
        "1 " * 20_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "+1" + "(" * 200_000,
    ]
    texts = {
        doc_id: f"{text} é jo@example.org"
        for doc_id, text in enumerate([*adversarial_texts, "é 1.2.3.4" * 20_000])
    }
    redacted = [
        row.text
        for row in sorted(redact_pii(make_documents_df(spark, texts), model).collect())
    ]
    assert all(text.endswith(" é [EMAIL]") for text in redacted)
    assert redacted[3] == "[EMAIL] é [EMAIL]" and redacted[5].startswith(
        "é [IP]" * 20_000
    )


def test_query_plan_has_no_python_udfs(spark, tables, model, capsys):
    find_pii(
        spark.read.parquet(f"{tables('sf0.001')}/documents.parquet"), model
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_empty_table(spark, model):
    assert (
        find_pii(make_documents_df(spark, {}), model).collect()
        == redact_pii(make_documents_df(spark, {}), model).collect()
        == []
    )


def test_sql_tree_scores_match_margins_and_calibration_recovers_probability(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 10, (4000, 2))
    labels = rng.random(4000) < np.where(
        (features[:, 0] > 2) & (features[:, 1] < 6), 0.8, 0.1
    )
    train_mask = np.arange(4000) < 2000
    trees_sql, margins = fit_trees(features, ["a", "b"], labels, train_mask, trees=5)
    sql_scores = (
        spark.createDataFrame(features[:50].tolist(), "a int, b int")
        .selectExpr(trees_sql)
        .collect()
    )
    np.testing.assert_allclose(np.ravel(sql_scores), margins[:50], atol=1e-9)
    slope, intercept = fit_calibration(margins[~train_mask], labels[~train_mask])
    assert np.median(
        sigmoid(slope * margins + intercept)[margins > 0]
    ) == pytest.approx(0.8, abs=0.05)
