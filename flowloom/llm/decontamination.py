"""Detect verbatim and edited copies of benchmark items in training documents using seed-and-extend alignment.

An item's *seeds* are its word trigrams that are improbable under the corpus word frequencies, regardless of how many
items contain them. Rarity is based on word frequencies rather than the trigram's own count, so even a heavily leaked
item still has seeds. Document trigrams are joined to the seeds, each hit yields a candidate passage, and Smith-Waterman
alignment verifies it against the item. Words are lowercased, stripped of punctuation and compared by 64-bit hash.

The benchmark can be any size: only two fixed-size hash tables are sent to tasks, and everything else uses joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.llm.alignment import MATCH, align
from flowloom.llm.arrays import (
    TextBuffer,
    to_list_array,
    iter_chunks,
    sizes_to_offsets,
    ragged_indices,
    unnest,
    window_hashes,
)
from flowloom.llm.corpus import (
    select_unique_texts,
    materialize_lookup_table,
    text_or_empty,
    configure_arrow_batch_size,
)
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly

_WORD_SLOTS = 2**20
_BIT_FILTER_SIZE = 2**26
_SEEDS_PER_SALT = 16
_PASSAGE_WORDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for selecting seeds and classifying alignments as leaks.

    An n-gram of ``seed_words`` words is a seed if its total surprisal is at least ``seed_bits``. An item's top
    ``least_seeds`` n-grams are always seeds, as is the top n-gram of every excerpt that would be a leak if copied
    verbatim. Seeds are selected independently for each item. An alignment is a leak if it reaches ``min_similarity``
    of a verbatim copy's score, or the score of ``min_words`` verbatim words, which catches excerpts of long items.
    Half of a very short item can match by chance, so below the score of ``chance_words`` only verbatim copies count.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    least_seeds: int = 3
    min_similarity: float = 0.5
    min_words: int = 13
    chance_words: int = 6

    def is_leak(self, score: Column, similarity: Column) -> Column:
        """Return whether an alignment with this score and similarity is a leak."""
        is_edited_copy = (similarity >= self.min_similarity) & (
            score >= MATCH * self.chance_words
        )
        return (similarity == 1) | is_edited_copy | (score >= MATCH * self.min_words)


def _hash_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer.of(pc.utf8_lower(chunk["text"])).terms()
    return words.hashes().view(np.int64), words.offsets


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(word_hashes.view(np.uint64), width).view(np.int64)


def _tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield chunk.select(["item", "item_id"]).append_column(
            "words", to_list_array(*_hash_words(chunk))
        )


def _compute_word_surprisal(texts: DataFrame, items: DataFrame) -> np.ndarray:
    """Compute surprisal in bits per word hash slot from corpus-wide counts. Tasks report only slots used by items."""
    slots = items.select(F.explode("words").alias("word")).select(
        F.pmod("word", F.lit(_WORD_SLOTS)).alias("slot")
    )
    item_slots = slots.distinct().toArrow()["slot"].to_numpy()

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_SLOTS + 1, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, _hash_words(chunk)[0] & (_WORD_SLOTS - 1), 1)
        counts[-1] = counts.sum()
        output_slots = np.append(item_slots[counts[item_slots] > 0], _WORD_SLOTS)
        yield pa.record_batch({"slot": output_slots, "seen": counts[output_slots]})

    totals = (
        texts.mapInArrow(count_words, "slot long, seen long")
        .groupBy("slot")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    counts = np.zeros(_WORD_SLOTS + 1)
    counts[totals["slot"].to_numpy()] = totals["seen"].to_numpy()
    pseudocount = 1 / 16
    return np.log2(
        (counts[-1] + pseudocount * _WORD_SLOTS) / (counts[:-1] + pseudocount)
    ).astype(np.float16)


def _is_best_ngram_in_excerpt(
    surprisal: np.ndarray,
    positions: np.ndarray,
    item_lengths: np.ndarray,
    config: LeakDetectionConfig,
) -> np.ndarray:
    """Flag each n-gram with the highest surprisal in some excerpt of its item that is just long enough to be a leak."""
    excerpt_lengths = (
        np.ceil(item_lengths * config.min_similarity)
        .astype(np.int64)
        .clip(config.chance_words, config.min_words)
    )
    excerpt_lengths = excerpt_lengths.clip(config.seed_words, item_lengths)
    first_idx = np.flatnonzero(positions + excerpt_lengths <= item_lengths)
    best_idx = first_idx
    last_idx = first_idx + excerpt_lengths[first_idx] - config.seed_words
    for step in range(1, config.min_words - config.seed_words + 1):
        candidate_idx = np.minimum(first_idx + step, last_idx)
        best_idx = np.where(
            surprisal[candidate_idx] > surprisal[best_idx], candidate_idx, best_idx
        )
    return np.bincount(best_idx, minlength=len(surprisal)) > 0


def _select_seeds(
    items: DataFrame, word_surprisal: np.ndarray, config: LeakDetectionConfig
) -> DataFrame:
    def score_item_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_hashes = batch["words"].flatten().to_numpy()
            lengths = batch["words"].value_lengths().to_numpy()
            row_idx, positions = ragged_indices(
                np.maximum(lengths - config.seed_words + 1, 0)
            )
            starts = sizes_to_offsets(lengths)[row_idx] + positions
            surprisal = word_surprisal[
                word_hashes[starts[:, None] + np.arange(config.seed_words)]
                % _WORD_SLOTS
            ].sum(axis=1, dtype=float)
            item_columns = {
                "item": batch["item"].take(row_idx),
                "item_words": lengths[row_idx],
                "item_place": positions,
            }
            is_seed = (surprisal >= config.seed_bits) | _is_best_ngram_in_excerpt(
                surprisal, positions, lengths[row_idx], config
            )
            ngrams = _hash_ngrams(word_hashes, config.seed_words)[starts]
            yield pa.record_batch(
                {"gram": ngrams, **item_columns, "bits": surprisal, "seeds": is_seed}
            )

    schema = "gram long, item long, item_words int, item_place long, bits double, seeds boolean"
    surprisal_window = Window.partitionBy("item").orderBy(F.desc("bits"), "item_place")
    return (
        items.mapInArrow(score_item_ngrams, schema)
        .withColumn(
            "seeds",
            F.col("seeds")
            | (F.row_number().over(surprisal_window) <= config.least_seeds),
        )
        .filter("seeds")
        .select("gram", "item", "item_words", "item_place")
    )


def _prefilter_ngrams(texts: DataFrame, seeds: DataFrame, width: int) -> DataFrame:
    """Return the document n-grams that pass a single-hash Bloom filter built from the seeds."""
    bit_idx = F.pmod("gram", F.lit(_BIT_FILTER_SIZE))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    cell_masks = (
        seeds.groupBy(F.shiftright(bit_idx, 6).alias("cell"))
        .agg(F.bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(_BIT_FILTER_SIZE // 64, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()

    def probe_filter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            word_hashes, offsets = _hash_words(chunk)
            ngrams = _hash_ngrams(word_hashes, width)
            starts = np.flatnonzero(
                bitset[(ngrams & (_BIT_FILTER_SIZE - 1)) >> 6] >> (ngrams & 63) & 1
            )
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            hits = {
                "gram": ngrams[starts],
                "doc_id": chunk["doc_id"].take(row_idx),
                "place": starts - offsets[row_idx],
            }
            yield pa.record_batch(hits).filter(starts + width <= offsets[row_idx + 1])

    return texts.mapInArrow(probe_filter, "gram long, doc_id long, place long")


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, width: int, scratch: ScratchDirectory
) -> DataFrame:
    """Join document n-grams to matching seeds, salting the join key to avoid skew.

    Seeds for an n-gram shared by many items are spread across salts, and each document n-gram is replicated to every
    salt. Each join key then has only a few seeds, so the matches for a shared passage are split across tasks.
    """
    salt_counts = materialize_lookup_table(
        seeds.groupBy("gram").agg(
            F.ceil(F.count("*") / _SEEDS_PER_SALT).alias("salts")
        ),
        scratch,
    )
    salted_seeds = seeds.join(salt_counts, "gram").withColumn(
        "salt", F.pmod(F.xxhash64("item", "item_place"), "salts")
    )
    return (
        _prefilter_ngrams(texts, seeds, width)
        .join(salt_counts, "gram")
        .select(
            "gram",
            "doc_id",
            "place",
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        )
        .join(
            materialize_lookup_table(salted_seeds.drop("salts"), scratch),
            ["gram", "salt"],
        )
    )


def _build_candidate_passages(hits: DataFrame) -> DataFrame:
    """Collect the word spans to align per document, merging hits that imply nearly the same item start position."""
    item_start = F.col("place") - F.col("item_place")
    item_length = F.col("item_words")
    padding = F.ceil(item_length / 2)
    return (
        hits.groupBy("doc_id", "item", item_length, F.floor(item_start / item_length))
        .agg(
            *alias_columns(
                start=F.greatest(F.min(item_start) - padding, F.lit(0)),
                end=F.max(item_start) + item_length + padding,
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item", "start", "end")).alias("wanted"))
    )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        word_hashes, offsets = _hash_words(chunk)
        row_idx, spans = unnest(chunk["wanted"])
        starts = offsets[row_idx] + spans["start"].to_numpy()
        lengths = (
            np.minimum(offsets[row_idx] + spans["end"].to_numpy(), offsets[row_idx + 1])
            - starts
        )
        key_columns = {
            "doc_id": chunk["doc_id"].take(row_idx),
            "item": spans["item"],
            "start": spans["start"],
        }
        # A passage is copied once per matching item, so the output can be far larger than the chunk. Emit it in batches.
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // _PASSAGE_WORDS_PER_BATCH)) + 1
        )
        for span_idx in np.split(np.arange(len(lengths)), split_points):
            passage_idx, positions = ragged_indices(lengths[span_idx])
            passages = to_list_array(
                word_hashes[starts[span_idx][passage_idx] + positions],
                sizes_to_offsets(lengths[span_idx]),
            )
            yield pa.record_batch(key_columns).take(span_idx).append_column(
                "passage", passages
            )


def _score_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score, start, end = align(batch["passage"], batch["words"])
        passage_start = batch["start"].to_numpy()
        max_score = MATCH * batch["words"].value_lengths().to_numpy()
        alignment = {
            "score": score,
            "similarity": score / max_score,
            "start": passage_start + start,
            "end": passage_start + end,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "item_id": batch["item_id"], **alignment}
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return the best alignment for each pair of a document and a benchmark item leaked into it.

    The output columns are ``doc_id``, ``item_id``, the alignment ``score``, its ``similarity`` (1 for a verbatim copy),
    and its ``start`` and ``end`` word offsets in the document. Ties go to the earliest alignment.

    Null text is treated as empty. Items with a null ID or fewer words than a seed never match, and items with identical
    text are reported under their smallest ID. Documents are deduplicated by ``doc_id`` (see
    ``corpus.deduplicate_by_id``) and extra columns are ignored. The result is empty if either input is empty.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = select_unique_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    distinct_items = (
        benchmark.filter(F.col("item_id").isNotNull())
        .groupBy(F.make_valid_utf8(text_or_empty()).alias("text"))
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    with ScratchDirectory(docs.sparkSession, "decontamination") as scratch:
        schema = "item long, item_id long, words array<long>"
        items = materialize_lookup_table(
            distinct_items.mapInArrow(_tokenize_items, schema), scratch
        )
        seeds = scratch.keep(
            _select_seeds(items, _compute_word_surprisal(texts, items), config), "seeds"
        )
        hits = _find_seed_hits(texts, seeds, config.seed_words, scratch)
        passages = texts.join(
            materialize_lookup_table(_build_candidate_passages(hits), scratch), "doc_id"
        ).mapInArrow(
            _extract_passages, "doc_id long, item long, start long, passage array<long>"
        )
        schema = "doc_id long, item_id long, score long, similarity double, start long, end long"
        alignments = (
            passages.join(items, "item")
            .repartition("doc_id", "item", "start")
            .mapInArrow(_score_passages, schema)
        )
        leaks = (
            alignments.filter(config.is_leak(F.col("score"), F.col("similarity")))
            .groupBy("doc_id", "item_id")
            .agg(
                F.min(
                    F.struct(
                        (-F.col("score")).alias("rank"),
                        "start",
                        "end",
                        "score",
                        "similarity",
                    )
                ).alias("best")
            )
            .select(
                "doc_id",
                "item_id",
                "best.score",
                "best.similarity",
                "best.start",
                "best.end",
            )
        )
        return checkpoint_eagerly(leaks)
