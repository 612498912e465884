"""Exact Jaccard similarity self-join on word shingles, returning similar pairs or near-duplicate groups.

Documents with identical shingle sets are deduplicated first. Candidate pairs are then generated by adaptive prefix
filtering (see ``prefixes``). Grouping takes two passes to avoid enumerating every pair in a near-duplicate group. The
first compares each document only with the leader (most representative document) of each of its prefix tokens, which
connects most groups. The second runs the full prefix join, but only between documents still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.llm.arrays import iter_chunks
from flowloom.llm.corpus import (
    select_unique_texts,
    materialize_lookup_table,
    configure_arrow_batch_size,
)
from flowloom.llm.prefixes import (
    build_adaptive_prefixes,
    build_shingle_sets,
    summarize_sets,
)
from flowloom.operators.components import connected_components
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly

# A token's candidate pairs are verified in tiles with roughly this many documents per side.
_TILE_SIDE = 256

_PREFIX_COLUMNS = ("doc_id", "size", "matches", "rest", "tokens")
_LINK_COLUMNS = ["doc_id", "other_doc_id", "n_shared", "n_union"]


class JaccardJoinResult(NamedTuple):
    """``links`` holds similar pairs of distinct sets; ``members`` maps each document to its set's representative."""

    links: DataFrame
    members: DataFrame


def _alias_as_other(*columns: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in columns]


def _min_overlap(threshold: Fraction, other_size_col: str = "other_size") -> Column:
    """Return the number of shingles that two sets of these sizes must share to reach ``threshold``."""
    divisor = threshold.numerator + threshold.denominator
    return F.call_function(
        "div",
        (F.col("size") + F.col(other_size_col)) * threshold.numerator + divisor - 1,
        F.lit(divisor),
    )


def _passes_positional_filter(threshold: Fraction) -> Column:
    """Check that both sets have enough shingles left to reach the minimum overlap if this token is their first match."""
    return F.least("rest", "other_rest") >= _min_overlap(threshold)


def _other_is_smaller() -> Column:
    return F.array("other_size", "other_doc_id") < F.array("size", "doc_id")


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode the base prefixes, which contain the first match of any similar pair, into one row per token.

    ``rest`` is the number of shingles remaining from that token onward.
    """
    base_length = (F.array_size("tokens") - F.col("matches") + 1).cast("int")
    base_prefix = F.slice(F.arrays_zip("tokens", "frequencies"), 1, base_length)
    entries = prefixes.select("*", F.posexplode(base_prefix).alias("at", "entry"))
    posting_cols = alias_columns(
        token=F.col("entry.tokens"),
        frequency=F.col("entry.frequencies"),
        rest=F.col("rest") - F.col("at"),
    )
    return entries.select(
        *prefixes.drop("matches", "rest", "tokens", "frequencies").columns,
        *posting_cols,
    )


def _filter_to_short_prefixes(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep only the shorter prefixes needed to match documents of equal or greater size."""
    return postings.filter(F.col("rest") >= _min_overlap(threshold, "size"))


def _join_all_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join postings on token, salting frequent tokens so that no single task generates all of their pairs."""
    num_salts = F.ceil(F.col("frequency") / _TILE_SIDE)
    salt = F.pmod(F.xxhash64("doc_id"), num_salts).alias("share")
    indexed = _filter_to_short_prefixes(postings, threshold).select(
        "token", salt, *_alias_as_other("doc_id", "size", "rest")
    )
    probes = postings.withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return probes.join(indexed, ["token", "share"]).filter(
        _other_is_smaller() & _passes_positional_filter(threshold)
    )


def _join_with_leaders(
    postings: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Join each posting with its token's leader.

    The leader is the document with the lowest fraction of rarer shingles, so it is the closest to a group's original.
    """
    leader_rank = F.struct(
        (F.col("rest") / F.col("size")).alias("share"),
        *_alias_as_other("doc_id", "size", "rest"),
    )
    leaders = (
        _filter_to_short_prefixes(postings, threshold)
        .groupBy("token")
        .agg(F.max(leader_rank).alias("leader"))
    )
    token_matches = postings.join(
        scratch.keep(leaders.select("token", "leader.*").drop("share"), "leaders"),
        "token",
    )
    return token_matches.filter(
        (F.col("doc_id") != F.col("other_doc_id"))
        & _passes_positional_filter(threshold)
    )


def _join_across_groups(
    postings: DataFrame, threshold: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Join postings across groups, first pruning them against one upper bound per token, group and size."""
    members = _filter_to_short_prefixes(postings, threshold).select(
        "token", *_alias_as_other("group", "size", "doc_id", "rest")
    )
    join_keys = ["token", "other_group", "other_size"]
    bounds = scratch.keep(
        members.groupBy(join_keys).agg(F.max("other_rest").alias("other_rest")),
        "bounds",
    )
    probes = (
        postings.join(bounds, "token")
        .filter(
            (F.col("group") != F.col("other_group"))
            & (F.col("other_size") <= F.col("size"))
        )
        .filter(_passes_positional_filter(threshold))
        .drop("group", "other_rest")
    )
    token_matches = members.join(materialize_lookup_table(probes, scratch), join_keys)
    return token_matches.filter(
        _other_is_smaller() & _passes_positional_filter(threshold)
    )


def _select_candidate_pairs(
    token_matches: DataFrame, prefixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs whose extended prefixes share enough tokens, with the tile of their first match."""
    required_matches = F.least("matches", "other_matches")

    def slice_prefix(side: str) -> Column:
        return F.slice(
            f"{side}tokens",
            1,
            (F.col(f"{side}rest") - _min_overlap(threshold) + required_matches).cast(
                "int"
            ),
        )

    tiles_per_side = F.ceil(F.col("frequency") / _TILE_SIDE)
    tile = F.xxhash64(
        "token",
        F.pmod(F.xxhash64("doc_id"), tiles_per_side),
        F.pmod(F.xxhash64("other_doc_id"), tiles_per_side),
    )
    pair_keys = alias_columns(
        doc_id=F.greatest("doc_id", "other_doc_id"),
        other_doc_id=F.least("doc_id", "other_doc_id"),
    )
    return (
        token_matches.groupBy(*pair_keys)
        .agg(
            *alias_columns(
                token=F.max_by("token", F.col("rest") + F.col("other_rest")),
                frequency=F.min("frequency"),
            )
        )
        .join(prefixes.select(*_alias_as_other(*_PREFIX_COLUMNS)), "other_doc_id")
        .join(prefixes.select(*_PREFIX_COLUMNS), "doc_id")
        .filter(
            F.array_size(slice_prefix(""))
            - F.array_size(F.array_except(slice_prefix(""), slice_prefix("other_")))
            >= required_matches
        )
        .select(tile.alias("tile"), "doc_id", "other_doc_id")
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs whose exact Jaccard similarity reaches ``threshold``.

    Rows must be sorted by tile and id, so that the sets of a document's lower-id partners are already cached.
    """
    current_tile, sets_by_id = None, {}
    for chunk in iter_chunks(batches):
        rows = zip(
            *(chunk[name].to_pylist() for name in ("tile", "doc_id", "partners"))
        )
        links = []
        for (tile, doc_id, partners), shingles in zip(
            rows, build_shingle_sets(chunk["text"], width)
        ):
            if tile != current_tile:
                current_tile, sets_by_id = tile, {}
            sets_by_id[doc_id] = shingles
            for partner in partners:
                merged = np.sort(
                    np.concatenate([shingles, sets_by_id[partner]]), kind="stable"
                )
                n_shared = np.count_nonzero(merged[1:] == merged[:-1])
                n_union = len(merged) - n_shared
                if n_shared * threshold.denominator >= n_union * threshold.numerator:
                    links.append((doc_id, partner, n_shared, n_union))
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T),
            _LINK_COLUMNS,
        )


def _verified(
    pairs: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the pairs that reach ``threshold``. Each text is shuffled once per tile rather than once per pair."""
    doc_request = F.struct("doc_id", F.col("other_doc_id").alias("partner"))
    partner_request = F.struct(
        *alias_columns(doc_id=F.col("other_doc_id"), partner=F.lit(None).cast("long"))
    )
    requests = (
        pairs.select("tile", F.inline(F.array(doc_request, partner_request)))
        .groupBy("tile", "doc_id")
        .agg(F.collect_list("partner").alias("partners"))
    )
    tiles = texts.join(
        materialize_lookup_table(requests, scratch), "doc_id"
    ).repartition("tile")
    verify = partial(_verify_tiles, width=width, threshold=threshold)
    return tiles.sortWithinPartitions("tile", "doc_id").mapInArrow(
        verify, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    )


@dataclass(frozen=True)
class _CorpusIndex:
    """A corpus indexed for the self-join. Its tables are valid only while ``scratch`` is open."""

    texts: DataFrame
    members: DataFrame
    prefixes: DataFrame
    width: int
    threshold: Fraction
    scratch: ScratchDirectory

    def links(self, token_matches: DataFrame) -> DataFrame:
        pairs = _select_candidate_pairs(token_matches, self.prefixes, self.threshold)
        return _verified(pairs, self.texts, self.width, self.threshold, self.scratch)

    def components(self, links: DataFrame) -> DataFrame:
        id_cols = "doc_id", "other_doc_id"
        edges = links.select(
            *alias_columns(node=F.greatest(*id_cols), parent=F.least(*id_cols))
        )
        return materialize_lookup_table(connected_components(edges), self.scratch)


@contextmanager
def _build_index(
    docs: DataFrame, threshold: float, width: int
) -> Iterator[_CorpusIndex]:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    configure_arrow_batch_size(docs.sparkSession)
    texts = select_unique_texts(docs)
    with ScratchDirectory(docs.sparkSession, "jaccard-join") as scratch:
        summaries = scratch.keep(summarize_sets(texts, width), "summaries")
        non_empty = summaries.filter(F.col("size") > 0)
        empty = summaries.filter(F.col("size") == 0)
        unique_sets = non_empty.groupBy("fingerprint", "size").agg(
            *alias_columns(copy_of=F.min("doc_id"), copies=F.count("*"))
        )
        unique_sets = materialize_lookup_table(unique_sets, scratch)

        member_cols = "doc_id", F.col("size").alias("n_shingles")
        members = non_empty.join(unique_sets, ["fingerprint", "size"]).select(
            *member_cols, "copy_of"
        )
        members = members.unionByName(
            empty.select(*member_cols, F.col("doc_id").alias("copy_of"))
        )
        prefixes = build_adaptive_prefixes(
            texts,
            summaries,
            unique_sets.withColumnRenamed("copy_of", "doc_id"),
            width,
            exact_threshold,
        )
        yield _CorpusIndex(
            texts,
            members,
            scratch.keep(prefixes, "prefixes"),
            width,
            exact_threshold,
            scratch,
        )


def _map_to_component_ids(
    df: DataFrame, id_col: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``id_col`` with the smallest id in its connected component."""
    parents = components.select(F.col("node").alias(id_col), "parent")
    return (
        df.join(parents, id_col, "left")
        .withColumn(id_col, F.coalesce("parent", id_col))
        .drop("parent")
    )


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    A document's set contains its distinct n-grams of ``shingle_words`` words, ASCII-lowercased and compared by 64-bit
    hash; a shorter document yields one shingle. ``members`` has one row per document with ``doc_id``, ``n_shingles``
    and ``copy_of``, the smallest id with an identical set. Only these representative ids appear in ``links``, as
    ``doc_id`` and a smaller ``other_doc_id`` with their ``n_shared`` shingle count and ``similarity``. Large groups of
    near-duplicates produce many links; to deduplicate, use ``find_near_duplicate_groups``, which needs only a few.

    A null or blank text has an empty set and no links. Rows that share an id are treated as one document (see
    ``corpus.deduplicate_by_id``), other columns are ignored, and empty input gives empty results.
    """
    with _build_index(docs, threshold, shingle_words) as index:
        links = index.links(
            _join_all_postings(_build_postings(index.prefixes), index.threshold)
        )
        scored_links = links.withColumn(
            "similarity", F.col("n_shared") / F.col("n_union")
        ).drop("n_union")
        return JaccardJoinResult(
            checkpoint_eagerly(scored_links), checkpoint_eagerly(index.members)
        )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Group documents that are connected by identical shingle sets or by ``jaccard_join`` links.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``copy_of`` (the smallest id with an identical set).

    A null or blank text has an empty set and forms its own group. Rows that share an id are treated as one document
    (see ``corpus.deduplicate_by_id``), other columns are ignored, and empty input gives an empty result.
    """
    with _build_index(docs, threshold, shingle_words) as index:
        initial_groups = index.components(
            index.links(
                _join_with_leaders(
                    _build_postings(index.prefixes), index.threshold, index.scratch
                )
            )
        )
        grouped_prefixes = _map_to_component_ids(
            index.prefixes.withColumn("group", F.col("doc_id")), "group", initial_groups
        )
        cross_links = index.links(
            _join_across_groups(
                _build_postings(grouped_prefixes), index.threshold, index.scratch
            )
        )
        # Contract each first-pass group to a single node for the second pass, regardless of its size.
        merged_groups = index.components(
            _map_to_component_ids(
                _map_to_component_ids(cross_links, "doc_id", initial_groups),
                "other_doc_id",
                initial_groups,
            )
        )

        grouped_members = _map_to_component_ids(
            index.members.withColumn("component_id", F.col("copy_of")),
            "component_id",
            initial_groups,
        )
        groups = _map_to_component_ids(grouped_members, "component_id", merged_groups)
        return checkpoint_eagerly(
            groups.select("doc_id", "n_shingles", "component_id", "copy_of")
        )
