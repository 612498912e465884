"""Train the PII span classifier and use it to detect and redact PII."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import collect_in_order
from flowloom.llm.corpus import (
    materialize_lookup_table,
    deduplicate_by_id,
    text_or_empty,
    with_rewritten_text,
)
from flowloom.llm.expressions import let
from flowloom.llm.pii.boosting import fit_calibration, fit_trees, sigmoid
from flowloom.llm.pii.candidates import (
    PII_TYPES,
    features,
    generate_candidates,
    with_positions,
)
from flowloom.operators.ordered import frame_before_current

_CANDIDATE_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression mapping candidate features to a calibrated probability, and a threshold per PII type."""

    probability_sql: str
    thresholds: Mapping[str, float]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that meets the target precision on held-out candidates, to maximize recall."""
    for threshold in _CANDIDATE_THRESHOLDS:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return threshold
    return _CANDIDATE_THRESHOLDS[-1]


def train_pii_model(
    labelled_docs: DataFrame, max_candidates: int = 20_000, precision: float = 0.98
) -> PiiModel:
    """Train the classifier on documents with a unique ``doc_id``, ``text`` and PII ``spans`` (kind, start, end).

    At most ``max_candidates`` candidate spans are sampled by hash. Three quarters of the documents are used to fit the
    trees; the rest are held out to calibrate the probabilities and tune each type's threshold to reach ``precision``.
    """
    feature_columns = features()
    candidates = with_positions(
        generate_candidates(labelled_docs.select("doc_id", "text"))
    ).filter(F.isnull("base"))

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == F.col("kind"))
            & (span["start"] == F.col("start"))
            & (span["end"] == F.col("end"))
        )

    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    sample = (
        candidates.join(
            labelled_docs.select(
                "doc_id", F.coalesce("spans", F.array()).alias("spans")
            ),
            "doc_id",
        )
        .select(
            F.xxhash64("doc_id", "generator", "ordinal").alias("draw"),
            F.array(
                held_out.cast("int"),
                F.exists("spans", matches_candidate).cast("int"),
                *feature_columns.values(),
            ).alias("row"),
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        raise ValueError("the labelled texts hold no candidate to learn from")
    dataset = np.array([record.row for record in sample])
    calibration_mask = dataset[:, 0] == 1
    labels = dataset[:, 1]
    feature_matrix = dataset[:, 2:]
    trees_sql, margins = fit_trees(
        feature_matrix, list(feature_columns), labels, ~calibration_mask
    )
    slope, intercept = fit_calibration(
        margins[calibration_mask], labels[calibration_mask]
    )
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in PII_TYPES:
        type_mask = calibration_mask & (
            feature_matrix[:, list(feature_columns).index(f"is_{kind}")] == 1
        )
        thresholds[kind] = _select_threshold(
            probabilities[type_mask], labels[type_mask], precision
        )
    return PiiModel(
        f"1 / (1 + exp(-({slope:.6f}D * ({trees_sql}) + {intercept:.6f}D)))", thresholds
    )


def _select_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per selected span. ``covered`` is the maximum end byte offset of the preceding spans.

    Candidates are scored before the shuffle so that no text is shuffled. A model-detected span contained in another
    span is redundant and is dropped; base rule spans are always kept.
    """
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    threshold = F.create_map(
        *[F.lit(item) for pair in model.thresholds.items() for item in pair]
    )[F.col("kind")]
    probability = F.coalesce(
        F.col("base").cast("double"), F.expr(model.probability_sql)
    )
    scored = (
        generate_candidates(texts)
        .withColumns(features())
        .withColumn("probability", probability)
    )
    span_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), F.desc("probability"), "generator"
    )
    return (
        with_positions(scored)
        .filter(F.coalesce("base", F.col("probability") >= threshold))
        .withColumn("base", F.col("base").isNotNull())
        .withColumn(
            "covered",
            F.coalesce(
                F.max("byte_end").over(frame_before_current(span_window)), F.lit(0)
            ),
        )
        .filter(F.col("base") | (F.col("byte_end") > F.col("covered")))
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start and then by kind in ``PII_TYPES`` order.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``, and a ``base`` flag that
    is true if a base rule matched it. Null text is treated as empty, and a document without PII gets an empty array.
    Rows are deduplicated by id (see ``corpus.deduplicate_by_id``), other columns are ignored, and empty input gives
    an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sort_key = F.array(
        "start", F.array_position(F.lit(list(PII_TYPES)), F.col("kind")), "end"
    )
    spans = collect_in_order(
        sort_key, F.struct("kind", "start", "end", "probability", "base")
    )
    spans_by_doc = (
        _select_spans(docs, model).groupBy("doc_id").agg(spans.alias("spans"))
    )
    return docs.join(spans_by_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all columns.

    A span contained in another gets no placeholder of its own. Null texts and texts without PII are unchanged.
    """
    docs = deduplicate_by_id(docs)
    redactions = (
        _select_spans(docs, model)
        .filter(F.col("byte_end") > F.col("covered"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("covered", "byte_start", "byte_end", "kind"))
            ).alias("cuts")
        )
    )

    def replace_spans(text_bytes: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            return F.substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def render_segment(span: Column) -> Column:
            return F.concat(
                decode_range(span["covered"], span["byte_start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        suffix = decode_range(
            F.element_at("cuts", -1)["byte_end"], F.length(text_bytes)
        )
        return F.concat(F.array_join(F.transform("cuts", render_segment), ""), suffix)

    def redact_text(text: Column) -> Column:
        return let(F.make_valid_utf8(text).cast("binary"), replace_spans)

    return with_rewritten_text(docs, materialize_lookup_table(redactions), redact_text)
