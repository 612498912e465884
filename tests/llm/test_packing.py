"""Tests for tokenization and lossless harmonic bin packing."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowloom.llm.packing import (
    HarmonicPacker,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from flowloom.llm.queries import get_default_tokenizer_file
from flowloom.llm.tokenizing import WordCachingTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "\x00",
    "'",
    "s",
    "ll",
    "the",
    "A",
    "é",
    "ж",
]
FRAGMENTS += ["漢", "🙂", "7", "²", ".", "|", "<", "<|endoftext|>", "é", "×"]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, WordCachingTokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), WordCachingTokenizer(tokenizer_json)


def encode_text(text: str | None) -> list[int]:
    return [
        *tokenizers_of("byte_bpe_50k.json")[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(name, texts):
    reference_tokenizer, caching_tokenizer = tokenizers_of(name)
    ids, offsets = caching_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("max_padding", [0, 0.01, 10])
def test_piece_count_matches_size_class_and_padding_is_bounded(max_padding):
    rng = random.Random(1)
    packer = HarmonicPacker(PackingConfig(max_padding=max_padding))
    lengths = [*range(1, 1100), *(rng.randrange(1, 5000) for _ in range(500))]
    sequences = [
        sequence
        for doc_id, length in enumerate(lengths)
        for sequence in packer.add(doc_id, np.zeros(length))
    ]
    sequences += packer.finish()
    for size_class, pieces in sequences:
        sizes = [len(piece.ids) for piece in pieces]
        assert sum(sizes) <= 1024
        assert (
            size_class == 16
            or [1024 // size for size in sizes] == [size_class] * size_class
        )
    assert sum(len(piece.ids) for _, pieces in sequences for piece in pieces) == sum(
        lengths
    )
    remainders = sum(1024 % size_class for size_class, _ in sequences)
    assert 1024 * (len(sequences) - 1) <= (1 + max_padding) * sum(lengths) + remainders


def test_packing_round_trip_preserves_all_documents(any_scale):
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, size))
        for size in [*rng.choices(range(900), k=80), 60_000]
    ] + EDGE_CASE_TEXTS * 2
    rows = [*enumerate(texts), (0, texts[0]), (1, None), (None, "no id")]
    pieces = pack_documents(
        make_documents_df(any_scale, rows), get_default_tokenizer_file()
    ).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: encode_text(text) for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = random.Random(3)
    docs_df = make_documents_df(
        spark,
        {doc_id: " ".join(generate_words(rng, doc_id)) for doc_id in range(150)},
        partitions=1,
    )
    packed_df, reordered_packed_df = (
        pack_documents(df, get_default_tokenizer_file())
        for df in (docs_df, docs_df.sortWithinPartitions("text"))
    )
    assert packed_df.collect() == reordered_packed_df.collect()


@pytest.mark.parametrize("text, padding", [("a b c", 0), ("a b c d", 3)])
def test_pads_sequences_unless_length_is_power_of_two(spark, text, padding):
    config = PackingConfig(capacity=8, last_class=2)
    pieces_df = pack_documents(
        make_documents_df(spark, {1: text}), get_default_tokenizer_file(), config
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=8, pad_id=7).collect()
    assert sorted(np.frombuffer(sequence.ids, "<u4")[: sequence.tokens]) == sorted(
        encode_text(text)
    )
    assert (
        np.frombuffer(sequence.ids, "<u4")[sequence.tokens :].tolist() == [7] * padding
    )


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, {}), get_default_tokenizer_file()
        ).collect()
        == []
    )
