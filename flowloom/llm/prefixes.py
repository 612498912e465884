"""Shingle sets and adaptive prefix filtering for the Jaccard join.

Shingles are ordered by ascending corpus frequency. If two sets share ``a`` shingles, their first ``m`` common
shingles are among the first ``size - a + m`` of each set. A document can therefore index ``m - 1`` more shingles than
the basic prefix filter and require ``m`` matches from a candidate. Each document uses the ``m`` with the lowest
estimated cost (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.llm.arrays import (
    TextBuffer,
    to_list_array,
    iter_chunks,
    sizes_to_offsets,
    ragged_indices,
    mix64,
    window_hashes,
)
from flowloom.llm.bundles import (
    BUNDLE_SCHEMA,
    MAX_FAN_OUT,
    ShuffleRouter,
    assign_buckets,
    unpack_bundles,
)
from flowloom.operators.skew import get_heavy_row_threshold

MAX_MATCHES = 8

# A shingle outside the top 2**18 accounts for under 1 / 2**18 of all occurrences, so it cannot cause a straggler task.
_MAX_HOT_SHINGLES = 2**18
_BUCKET_RECORDS = 2**20
_BUNDLE_BATCH_BYTES = 2**22

# Approximate per-shingle cost of verifying a pair, measured in rows of the candidate join.
_VERIFICATION_COST = 0.5
# Adjacent shingles overlap, so most documents that share one by chance also share the next.
_MATCH_SURVIVAL_RATE = 0.8


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words yields one shingle."""
    words = TextBuffer.of(texts).ascii_lowered().words()
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    shingle_sets = []
    for start, word_count in zip(words.offsets.tolist(), words.counts.tolist()):
        if word_count < width:
            shingle_sets.append(
                mix64(
                    window_hashes(hashes[start : start + word_count], word_count)
                    + np.uint64(word_count)
                )
            )
        else:
            sorted_hashes = np.sort(shingles[start : start + word_count - width + 1])
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
    return shingle_sets


def _summarize_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], width)
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        is_frequent = doc_counts >= max(3, len(shingle_sets) // 100)
        frequent_counts = pa.StructArray.from_arrays(
            [shingles[is_frequent].view(np.int64), doc_counts[is_frequent]],
            ["shingle", "holders"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "frequent": pa.ListArray.from_arrays(
                    [0] + [len(frequent_counts)] * len(shingle_sets), frequent_counts
                ),
            }
        )


def summarize_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``size`` and ``fingerprint`` of each shingle set.

    The first row of each chunk also carries the document counts of that chunk's ``frequent`` shingles.
    """
    schema = "doc_id long, size long, fingerprint binary, frequent array<struct<shingle long, holders long>>"
    return texts.mapInArrow(partial(_summarize_batches, width=width), schema)


def choose_required_matches(
    other_doc_counts: np.ndarray,
    first: np.ndarray,
    basic: np.ndarray,
    needed: np.ndarray,
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes each document's estimated cost.

    Starting at offset ``first``, ``other_doc_counts`` gives the number of other documents containing each of the
    document's shared shingles. ``basic`` is the basic prefix length and ``needed`` is the minimum overlap for a pair.

    The cost of a prefix is the postings it scans plus one verification per candidate. The candidate count is estimated
    from its longest posting list, assuming each additional required match prunes a fixed fraction. A longer prefix
    never has more candidates than a shorter one.
    """
    matches = np.minimum(np.arange(1, MAX_MATCHES + 1), needed[:, None])
    last = (first + basic - 2)[:, None] + matches
    cumulative_postings = sizes_to_offsets(other_doc_counts)
    postings = cumulative_postings[last + 1] - cumulative_postings[first][:, None]
    candidates = np.minimum.accumulate(
        other_doc_counts[last] * _MATCH_SURVIVAL_RATE ** (matches - 1), axis=1
    )
    return 1 + np.argmin(
        postings + candidates * _VERIFICATION_COST * needed[:, None], axis=1
    )


@dataclass(frozen=True)
class _PrefixIndexer:
    """The stages that build prefixes from texts. A *token* is the leading bits of a shingle's hash.

    Token collisions only add candidates. ``hot`` tokens are not recounted: they rank last, and their records are
    partitioned by document instead of by token to avoid skewed buckets.
    """

    width: int
    threshold: Fraction
    dropped_bits: int
    route: ShuffleRouter
    hot: np.ndarray
    hot_frequencies: np.ndarray

    def scatter(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit=_BUNDLE_BATCH_BYTES):
            shingle_sets = [
                shingles
                for subchunk in iter_chunks([chunk])
                for shingles in build_shingle_sets(subchunk["text"], self.width)
            ]
            tokens = (np.concatenate(shingle_sets) >> self.dropped_bits).view(np.int64)
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )
            # Range-partition the tokens so that the leading bits shared within a bucket compress well.
            bucket_ids = tokens // (
                2 ** (64 - self.dropped_bits) // self.route.buckets + 1
            )
            is_hot = np.isin(tokens, self.hot)
            bucket_ids[is_hot] = assign_buckets(doc_ids[is_hot], self.route.buckets)
            yield self.route.pack(bucket_ids, doc_ids, tokens)

    def count(self, bundles: pa.Table) -> pa.Table:
        """Emit the frequency of each document's shared tokens, bucketed by document. Unique tokens are omitted."""
        doc_ids, tokens = unpack_bundles(bundles, 2)
        token_codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(token_codes)[token_codes]
        is_hot = np.isin(tokens, self.hot)
        frequencies[is_hot] = self.hot_frequencies[
            np.searchsorted(self.hot, tokens[is_hot])
        ]
        is_shared = frequencies > 1
        doc_ids = doc_ids[is_shared]
        tokens = tokens[is_shared]
        frequencies = frequencies[is_shared]
        return pa.table(
            self.route.pack(
                assign_buckets(doc_ids, self.route.buckets),
                doc_ids,
                tokens,
                frequencies,
            )
        )

    def address(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, sizes, copies = (
                batch[name].to_numpy() for name in ("doc_id", "size", "copies")
            )
            yield self.route.pack(
                assign_buckets(doc_ids, self.route.buckets), doc_ids, sizes, copies
            )

    def cut_prefixes(self, shared_tokens: pa.Table, indexed_docs: pa.Table) -> pa.Table:
        doc_ids, sizes, copies = unpack_bundles(indexed_docs, 3)
        token_doc_ids, tokens, frequencies = unpack_bundles(shared_tokens, 3)
        id_order = np.argsort(doc_ids)
        is_indexed = np.isin(token_doc_ids, doc_ids)
        doc_indices, tokens, frequencies = (
            id_order[np.searchsorted(doc_ids[id_order], token_doc_ids[is_indexed])],
            tokens[is_indexed],
            frequencies[is_indexed],
        )

        # A token found only in a document's exact duplicates counts as unique. Prune documents with too many unique
        # tokens to reach the minimum overlap.
        is_shared = frequencies > copies[doc_indices]
        shared_counts = np.bincount(doc_indices[is_shared], minlength=len(sizes))
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        can_match = shared_counts >= min_overlap
        selected = np.flatnonzero(is_shared & can_match[doc_indices])
        selected = selected[
            np.lexsort((tokens[selected], frequencies[selected], doc_indices[selected]))
        ]
        tokens, frequencies, other_doc_counts = (
            tokens[selected],
            frequencies[selected],
            frequencies[selected] - copies[doc_indices[selected]],
        )
        doc_ids, sizes, shared_counts, min_overlap = (
            doc_ids[can_match],
            sizes[can_match],
            shared_counts[can_match],
            min_overlap[can_match],
        )

        basic_lengths = shared_counts - min_overlap + 1
        required_matches = choose_required_matches(
            other_doc_counts,
            sizes_to_offsets(shared_counts)[:-1],
            basic_lengths,
            min_overlap,
        )
        prefix_lengths = basic_lengths + required_matches - 1
        doc_indices, positions = ragged_indices(prefix_lengths)
        prefix_tokens, prefix_frequencies = (
            to_list_array(
                values[sizes_to_offsets(shared_counts)[doc_indices] + positions],
                sizes_to_offsets(prefix_lengths),
            )
            for values in (tokens, frequencies)
        )
        scalar_columns = {
            "doc_id": doc_ids,
            "size": sizes,
            "matches": required_matches,
            "rest": shared_counts,
        }
        return pa.table(
            {
                **scalar_columns,
                "tokens": prefix_tokens,
                "frequencies": prefix_frequencies,
            }
        )


def _build_indexer(
    summaries: DataFrame, width: int, threshold: Fraction
) -> _PrefixIndexer:
    spark = summaries.sparkSession
    num_docs, num_shingles = summaries.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    dropped_bits = max(1, 64 - 10 - num_shingles.bit_length())
    hot_token_counts = (
        summaries.select(F.inline("frequent"))
        .groupBy(F.shiftrightunsigned("shingle", dropped_bits).alias("token"))
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") > get_heavy_row_threshold(spark))
        .orderBy(F.desc("holders"), "token")
        .limit(_MAX_HOT_SHINGLES)
    )
    hot_tokens, doc_counts = (
        np.array(sorted(hot_token_counts.collect()), np.int64).reshape(-1, 2).T
    )
    num_buckets = max(
        2 * spark.sparkContext.defaultParallelism, num_shingles // _BUCKET_RECORDS + 1
    )
    router = ShuffleRouter(
        num_buckets, min(MAX_FAN_OUT, get_heavy_row_threshold(spark))
    )
    return _PrefixIndexer(
        width, threshold, dropped_bits, router, hot_tokens, num_docs + doc_counts
    )


def build_adaptive_prefixes(
    texts: DataFrame,
    summaries: DataFrame,
    docs_to_index: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build a prefix for each document in ``docs_to_index`` (``doc_id``, ``size``, ``copies``) that could match another.

    Each row has the ``doc_id``, ``size``, number of required ``matches``, and the prefix ``tokens`` with their
    ``frequencies``. Tokens unique to the document sort first and are omitted; ``rest`` counts the remaining shingles.
    """
    indexer = _build_indexer(summaries, width, threshold)

    def count_tokens(bundles: pa.Table) -> pa.Table:
        return indexer.count(bundles)

    def build_prefixes(shared_tokens: pa.Table, indexed_docs: pa.Table) -> pa.Table:
        return indexer.cut_prefixes(shared_tokens, indexed_docs)

    router = indexer.route
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Buckets are equally sized, so round-robin assignment balances the tasks better than hash partitioning.
    token_bundles = router.by_bucket(
        texts.mapInArrow(indexer.scatter, BUNDLE_SCHEMA), 2
    ).repartitionById(num_partitions, "bucket")
    frequency_bundles = router.by_bucket(
        token_bundles.groupBy("bucket").applyInArrow(count_tokens, BUNDLE_SCHEMA), 3
    )
    doc_bundles = router.by_bucket(
        docs_to_index.select("doc_id", "size", "copies").mapInArrow(
            indexer.address, BUNDLE_SCHEMA
        ),
        3,
    )
    schema = "doc_id long, size long, matches long, rest long, tokens array<long>, frequencies array<long>"
    return (
        frequency_bundles.groupBy("bucket")
        .cogroup(doc_bundles.groupBy("bucket"))
        .applyInArrow(build_prefixes, schema)
    )
