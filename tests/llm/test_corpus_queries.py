"""Tests for the built-in corpus queries on the sample tables, checked against brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowloom.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import load_sample_texts
from tests.llm.test_packing import encode_text

QUERY_NAMES = [
    "personal_data",
    "near_duplicates",
    "languages",
    "repeated_bytes",
    "main_texts",
    "benchmark_leaks",
]
QUERY_NAMES += [
    "url_verdicts",
    "quality_verdicts",
    "repeated_passages",
    "packed_pieces",
]


def digest(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def data_dir(tables):
    return tables("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return load_sample_texts(data_dir)


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query_name: getattr(queries, query_name)(
                    spark, data_dir
                ).collect(),
                name,
            )
            for name in QUERY_NAMES
        }
        yield lambda name: sorted(futures[name].result())


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_near_duplicates(rows_of, texts):
    expected = brute_force.cluster_by_jaccard(texts)
    assert {row.doc_id: row[1:3] for row in rows_of("near_duplicates")} == expected


def test_repeated_bytes(rows_of, texts):
    deduplicated = sorted(brute_force.without_repeated_bytes(texts, 200).items())
    expected = [
        (doc_id, num_removed + len(remaining), num_removed, num_runs, digest(remaining))
        for doc_id, (num_removed, num_runs, remaining) in deduplicated
    ]
    assert rows_of("repeated_bytes") == expected


def test_repeated_passages(rows_of, texts):
    deduplicated = sorted(brute_force.without_repeated_words(texts, 50).items())
    assert rows_of("repeated_passages") == [
        (doc_id, len(texts[doc_id].split()), num_removed, digest(remaining))
        for doc_id, (num_removed, remaining) in deduplicated
    ]


def test_personal_data(rows_of, texts):
    for row, doc_id in zip(rows_of("personal_data"), sorted(texts), strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in brute_force.base_spans(texts[doc_id])
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[:6] == (doc_id, *counts, digest(",".join(expected_spans))) and set(
            expected_spans
        ) <= set(row.spans.split(","))


def test_languages(rows_of, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(data_dir, "documents")}
    held_out = [row for row in rows_of("languages") if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_main_texts(rows_of, data_dir):
    for row, page in zip(rows_of("main_texts"), table(data_dir, "pages"), strict=True):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, lines)) and row.n_chars == len(
            row.text
        )


def test_benchmark_leaks(rows_of, texts, data_dir):
    benchmark_texts = [item["text"] for item in table(data_dir, "benchmark")]
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = {row.doc_id for row in rows_of("benchmark_leaks") if row.contaminated}
    assert (
        len(rows_of("benchmark_leaks")) == len(texts)
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )


def test_url_verdicts(rows_of, data_dir):
    for row, page in zip(
        rows_of("url_verdicts"), table(data_dir, "pages"), strict=True
    ):
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if re.match(rf"\w+://([^/]*\.)?{re.escape(rule)}", page["url"])
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "allow" if row.upper_bound >= 0.5 else "block"
        )


def test_quality_verdicts(rows_of, texts, data_dir):
    rows = rows_of("quality_verdicts")
    assert [row[:6] for row in rows] == [
        (doc_id, *brute_force.compute_text_metrics(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    high_quality_ids = {
        label["doc_id"] for label in table(data_dir, "labels") if label["quality"]
    }
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if row.doc_id in high_quality_ids and not row.base_failed
            ]
        )
        > 0.98
    )


def test_packed_pieces(rows_of, texts):
    token_ids = {
        doc_id: np.array(encode_text(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = rows_of("packed_pieces")
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in pieces
    )
    total_tokens = sum(row.length for row in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len({row.sequence_id for row in pieces})
    )
