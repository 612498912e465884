"""Batch tokenization with a word-level cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flowloom.llm.arrays import SPACE, TextBuffer

_MAX_CACHE_BYTES = 2**23

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WHITE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# An optional space followed by Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = r"\A ?[^\PL\x{530}-\x{10FFFF}]+\z"


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose added tokens cannot be confused with parts of words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    return pre_tokenizer.use_regex and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or " " in token.content
        or token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _build_byte_level_alphabet() -> str:
    """Build the byte-to-character table: printable bytes map to themselves, the rest to code points from 256 up."""
    printable = set(ByteLevel.alphabet())
    spare_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte) in printable else next(spare_code_points))
        for byte in range(256)
    )


class WordCachingTokenizer:
    """Caching wrapper that returns the same ids as the given ``tokenizers`` definition, without adding special tokens.

    Byte-level tokens never cross from a letter to an ASCII non-letter, or cross the start of a single space. Texts are
    split at those boundaries, the pieces are dictionary-encoded with Arrow, and only cache misses are tokenized.
    Tokenizers that do not support this splitting receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_words = _supports_word_caching(tokenizer)
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._ends_letters = np.array(
            [byte < 0x80 and not chr(byte).isalpha() for byte in range(256)]
        )
        self._ends_letters[list(b"".join(added_tokens))] = False
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            [token[0] for token in added_tokens] + _WHITE_SPACE_LEAD_BYTES
        ] = False
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_words:
            is_letter = (data | 0x20) - ord("a") < 26
            # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
            is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
            word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
            is_boundary[word_ends] = self._ends_letters[data[word_ends]]
            spaces = (
                np.flatnonzero(
                    (data[:-2] > SPACE) & ~is_letter[:-2] & (data[1:-1] == SPACE)
                )
                + 1
            )
            is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        tokenize = self._tokenizer.model.tokenize
        alphabet = _build_byte_level_alphabet()
        plain_mask = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        ids = (
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(word, "strict", alphabet)[0]
                    )
                ]
                if is_plain
                else encode(word.decode(), add_special_tokens=False).ids
            )
            for word, is_plain in zip(
                words.to_numpy(zero_copy_only=False),
                (plain_mask & self._by_words).tolist(),
            )
        )
        return pa.array(ids, self._ids.type)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset plus the final end offset."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        texts = TextBuffer.of(column)
        n_cached = len(self._words)
        boundaries = self._cuts(texts)
        dict_encoded = pa.concat_arrays(
            [self._words, TextBuffer(texts.data, boundaries).to_arrow()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, self._ids_of(self._words[n_cached:])])
        ids = self._ids.take(dict_encoded.indices[n_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )
