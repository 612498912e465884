"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated across a host's documents.

Uses only native Spark expressions. Evaluation reads the texts once and never shuffles them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.llm.corpus import (
    WORD_PATTERN,
    select_unique_texts,
    materialize_lookup_table,
    deduplicate_by_id,
    with_rewritten_text,
    exclude_ids,
)
from flowloom.llm.expressions import let, array_sum
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31

# Matches any run of whitespace within a line other than a single space.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09\x0B-\x0D](?:[\x20\x09\x0B-\x0D]++|(?<!\x20))"


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds for document and line filtering.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are in repeated trigrams. A line is boilerplate for a host if it appears in more than ``line_documents``
    of that host's documents, regardless of how many the host has. A document is also dropped if less than
    ``min_kept_share`` of it remains after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 5
    min_kept_share: float = 0.5


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram's hash and position are packed into one integer for sorting; only equal hashes are compared as text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            *alias_columns(text=F.concat_ws(" ", *get_ngram(position)), place=position)
        )

    start_words = F.slice(
        words, 1, F.greatest(F.array_size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    keys = F.transform(
        start_words,
        lambda _, position: F.shiftleft(
            F.xxhash64(*get_ngram(position)), _POSITION_BITS
        ).bitwiseOR(position),
    )
    candidates = F.transform(
        _filter_duplicate_keys(keys, lambda key: F.shiftright(key, _POSITION_BITS)),
        decode_key,
    )
    start_positions = _filter_duplicate_keys(
        candidates, lambda candidate: candidate["text"]
    )["place"]
    covered_positions = F.flatten(
        F.transform(
            start_positions, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
    )
    return F.array_size(F.array_distinct(covered_positions))


def compute_text_measures(text: Column) -> Column:
    """Return a struct of the ``MEASURES`` for a non-null text."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_measures(words: Column) -> Column:
        values = (
            F.array_size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.array_size(lines)
                - F.array_size(F.array_distinct(lines)),
            ),
            _words_in_repeated_windows(words),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(MEASURES, values, strict=True)
            ]
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_measures)


def _hash_lines(text: Column) -> Column:
    """Return each line's ``hash`` and ``chars`` after lowercasing, normalizing whitespace and replacing numbers with 0."""
    normalized = F.regexp_replace(
        F.regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " "), "[0-9]+", "0"
    )
    lines = F.transform(F.split(F.lower(normalized), "\n"), lambda line: F.trim(line))
    return F.transform(
        lines,
        lambda line: F.struct(
            *alias_columns(hash=F.xxhash64(line), chars=F.length(line))
        ),
    )


def _find_boilerplate_lines(doc_metrics: DataFrame, rules: QualityConfig) -> DataFrame:
    """Return the (host, hash) of lines over the document limit. Map-side aggregation prevents skew from hot lines."""
    return (
        doc_metrics.select(
            "host", F.explode(F.array_distinct("lines.hash")).alias("hash")
        )
        .groupBy("host", "hash")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > rules.line_documents)
        .select("host", "hash")
    )


def _verdicts(
    doc_metrics: DataFrame, rules: QualityConfig, scratch: ScratchDirectory
) -> DataFrame:
    removals = (
        doc_metrics.select(
            "doc_id", "host", F.posexplode("lines").alias("number", "line")
        )
        .select("doc_id", "host", "number", "line.*")
        .filter(F.col("chars") > 0)
        .join(
            materialize_lookup_table(
                _find_boilerplate_lines(doc_metrics, rules), scratch
            ),
            ["host", "hash"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(
            *alias_columns(
                removed_chars=F.sum("chars"),
                removed_lines=F.sort_array(F.collect_list("number")),
            )
        )
    )
    word_count = F.col("n_words")
    failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    kept_share = 1 - F.coalesce(F.try_divide("removed_chars", "chars"), F.lit(0.0))
    return (
        doc_metrics.select(
            "doc_id", *MEASURES, array_sum(F.col("lines.chars")).alias("chars")
        )
        .join(removals, "doc_id", "left")
        .select(
            "doc_id",
            *MEASURES,
            *alias_columns(
                base_failed=failed,
                kept=~failed & (kept_share >= rules.min_kept_share),
                kept_share=kept_share,
            ),
            F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        )
    )


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each document's metrics, its boilerplate lines, and whether it passes the quality filter.

    The output columns are ``doc_id``, the ``MEASURES``, ``base_failed`` (failed the base checks), ``kept`` (passed the
    base checks and meets ``min_kept_share``), ``kept_share`` (fraction of line characters retained), and
    ``removed_lines`` (zero-based line numbers).

    Null text is treated as empty and therefore fails. Blank lines are never removed. Documents with a null ``host`` are
    grouped as one host. Rows are deduplicated by id (see ``corpus.deduplicate_by_id``), so duplicates count once
    towards a line's frequency. Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_unique_texts(docs, F.xxhash64(host).alias("host"))
    lines = _hash_lines(F.col("text")).alias("lines")
    measures = F.inline(F.array(compute_text_measures(F.col("text"))))
    with ScratchDirectory(docs.sparkSession, "quality") as scratch:
        doc_metrics = scratch.keep(
            texts.select("doc_id", "host", lines, measures), "measured"
        )
        return checkpoint_eagerly(_verdicts(doc_metrics, rules, scratch))


def clean_documents(
    docs: DataFrame, host: str = "source", rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with boilerplate lines removed and all columns preserved."""
    docs = deduplicate_by_id(docs)
    quality_results = evaluate_quality(docs, host, rules)
    edits = quality_results.filter(
        F.col("kept") & (F.array_size("removed_lines") > 0)
    ).select("doc_id", "removed_lines")

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    passing_docs = exclude_ids(docs, quality_results.filter(~F.col("kept")))
    return with_rewritten_text(
        passing_docs,
        materialize_lookup_table(edits),
        lambda text: let(F.split(text, "\n"), remove_boilerplate),
    )
