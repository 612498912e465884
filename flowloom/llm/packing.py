"""Pack tokenized documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of a sequence is in size class k, and a class k sequence holds exactly k
pieces. This needs only one open sequence per class and no coordination between workers, so each task packs its own
partition without a shuffle. Because documents can be split, a piece that would need too much padding is split to fill
a slot of the next class, and the smallest pieces are simply concatenated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import collect_in_order
from flowloom.llm.arrays import iter_chunks
from flowloom.llm.corpus import select_unique_texts, configure_arrow_batch_size
from flowloom.llm.tokenizing import WordCachingTokenizer

_ID_BYTES = 4
_TOKENIZE_BATCH_BYTES = 2**22
_SEQUENCES_PER_TASK = 2**32
_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``capacity`` tokens, and each document ends with ``end_id``.

    ``max_padding`` limits a document's padding as a fraction of its length, so a higher limit means fewer splits. A
    class k sequence also leaves ``capacity % k`` tokens unused. Pieces of ``last_class`` and smaller need no padding.
    """

    capacity: int = 1024
    end_id: int = 0
    max_padding: float = 0.01
    last_class: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.last_class < 2 or self.max_padding < 0:
            raise ValueError(
                "capacity must be at least 1, last_class at least 2 and max_padding at least 0"
            )


class DocumentPiece(NamedTuple):
    """A slice of token ``ids`` beginning at ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split the piece into its first ``length`` ids and the remainder."""
        doc_id, doc_tokens, start, ids = self
        return DocumentPiece(doc_id, doc_tokens, start, ids[:length]), DocumentPiece(
            doc_id, doc_tokens, start + length, ids[length:]
        )


class HarmonicPacker:
    """Tracks one task's open sequences. ``add`` and ``finish`` yield (size class, pieces) for each completed sequence."""

    def __init__(self, rules: PackingConfig) -> None:
        self._rules = rules
        self._open: dict[int, list[DocumentPiece]] = defaultdict(list)
        self._room_for_smallest = rules.capacity

    def add(
        self, doc_id: int, ids: np.ndarray
    ) -> Iterator[tuple[int, list[DocumentPiece]]]:
        """Pack all of a document's tokens, splitting it as needed."""
        capacity = self._rules.capacity
        remaining = DocumentPiece(doc_id, len(ids), 0, ids)
        while len(remaining.ids):
            size_class = max(1, capacity // len(remaining.ids))
            if capacity / size_class - len(
                remaining.ids
            ) > self._rules.max_padding * len(ids):
                size_class += 1
            if size_class >= self._rules.last_class:
                yield from self._lay_end_to_end(remaining)
                return
            piece, remaining = remaining.cut(capacity // size_class)
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)

    def finish(self) -> Iterator[tuple[int, list[DocumentPiece]]]:
        """Merge and flush the open sequences, so that each task emits at most one incomplete sequence."""
        last_class = self._rules.last_class
        for size_class in sorted(self._open.keys() - {last_class}):
            for piece in self._open.pop(size_class):
                yield from self._lay_end_to_end(piece)
        if self._open:
            yield last_class, self._open.pop(last_class)

    def _lay_end_to_end(
        self, remaining: DocumentPiece
    ) -> Iterator[tuple[int, list[DocumentPiece]]]:
        last_class = self._rules.last_class
        while len(remaining.ids):
            piece, remaining = remaining.cut(self._room_for_smallest)
            self._open[last_class].append(piece)
            self._room_for_smallest -= len(piece.ids)
            if not self._room_for_smallest:
                self._room_for_smallest = self._rules.capacity
                yield last_class, self._open.pop(last_class)


def _build_piece_batch(
    sequences: list[tuple[int, list[DocumentPiece]]], first_sequence_id: int
) -> pa.RecordBatch:
    numeric_rows, ids = [], []
    for sequence_id, (size_class, pieces) in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, piece_ids in pieces:
            numeric_rows.append(
                (
                    doc_id,
                    start,
                    len(piece_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    size_class,
                )
            )
            ids.append(piece_ids.tobytes())
            offset += len(piece_ids)
    columns = np.array(numeric_rows, np.int64).reshape(-1, len(_NUMERIC_COLUMNS)).T
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` JSON file and assign every token to exactly one piece.

    Returns one row per piece with ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and gapless ``offset`` in that sequence, the sequence's ``size_class``, and its ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive. Packing depends on the input
    partitioning but not on row order within a partition, so task retries are deterministic.

    A null or empty text yields only the end id. Rows that share an id are treated as one document (see
    ``corpus.deduplicate_by_id``), other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(rules)
        end_token = np.array([rules.end_id], "<u4")
        tokenizer, next_id = None, 0
        for chunk in iter_chunks(batches, limit=_TOKENIZE_BATCH_BYTES):
            if tokenizer is None:
                tokenizer = WordCachingTokenizer(tokenizer_json)
                next_id = chunk["task"][0].as_py() * _SEQUENCES_PER_TASK
            ids, offsets = tokenizer.encode(chunk["text"])
            completed = []
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                completed += packer.add(
                    doc_id, np.concatenate([token_ids, end_token], dtype="<u4")
                )
            yield _build_piece_batch(completed, next_id)
            next_id += len(completed)
        yield _build_piece_batch(list(packer.finish()), next_id)
        # The Python worker is reused by later stages, and Arrow would otherwise retain the word cache's memory.
        del tokenizer
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(docs.sparkSession)
    sorted_docs = select_unique_texts(docs).sortWithinPartitions("doc_id")
    texts = sorted_docs.withColumns(
        {"text": F.make_valid_utf8("text"), "task": F.spark_partition_id()}
    )
    return texts.mapInArrow(
        pack_partition,
        ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"]),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its token count (``tokens``) and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two, which fits a shorter batch shape.
    """
    tokens = F.col("tokens")
    concatenated_ids = F.aggregate(
        "ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count(tokens) == 1, tokens).otherwise(capacity).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            collect_in_order("offset", "ids").alias("ids"),
        )
        .withColumn(
            "ids",
            F.rpad(
                concatenated_ids,
                padded_length * _ID_BYTES,
                F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
            ),
        )
    )
