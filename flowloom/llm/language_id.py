"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is greedily parsed into the longest
phrases that occur in the reference. Encoding a phrase costs log2(reference length) bits, so the phrase count times
that cost estimates the document's cross entropy. The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.llm.arrays import TextBuffer, iter_chunks, ragged_indices
from flowloom.llm.corpus import text_or_empty, configure_arrow_batch_size

UNDETERMINED = "und"

# Texts are split into segments of this length for vectorized parsing; phrases never cross a segment boundary.
SEGMENT_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_CHARS = 2048
_PARSE_BATCH_SIZE = 2**21

# Phrases are not independent evidence, so it takes this many bits to double the odds of a language.
_BITS_PER_DOUBLING = 4


def normalize_to_letters(texts: pa.Array) -> pa.Array:
    """Normalize texts to lowercase runs of letters separated by single spaces, encoded as UTF-8."""
    words = TextBuffer.of(pc.utf8_lower(texts)).terms(digits=False)
    return words.joined(np.arange(len(words.starts)), words.offsets)


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of ``reference`` as (state, byte, next state) edges, with initial state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte], state = clone, suffix_link[state]
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each column of ``segments``. Zero bytes are padding."""
    alphabet = edges[edges[:, 0] == 0, 1]
    symbol_ids = np.ones(256, np.int32)
    symbol_ids[0], symbol_ids[alphabet] = 0, np.arange(2, len(alphabet) + 2)

    # Each table entry is the next state's row offset (always even), with the low bit set if the byte starts a phrase.
    row_width = len(alphabet) + 2 + len(alphabet) % 2
    restart_row = np.ones(row_width, np.int32)
    restart_row[0], restart_row[symbol_ids[alphabet]] = (
        0,
        edges[: len(alphabet), 2] * row_width + 1,
    )
    transition_table = np.tile(restart_row, edges[:, 2].max() + 1)
    state, byte, target = edges[len(alphabet) :].T
    transition_table[state * row_width + symbol_ids[byte]] = target * row_width

    entries, phrase_counts = np.zeros((2, segments.shape[1]), np.int32)
    for next_bytes in segments:
        entries = transition_table.take((entries & -2) + symbol_ids.take(next_bytes))
        phrase_counts += entries & 1
    return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """The reference length and suffix automaton of each language, sorted by language name."""

    languages: tuple[str, ...]
    reference_bytes: tuple[int, ...]
    automata: tuple[np.ndarray, ...]

    def bits(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's encoding cost in bits: one row per language, then a byte-by-byte baseline row."""
        sizes = np.diff(texts.offsets)
        text_idx, segment_idx = ragged_indices(-(-sizes // SEGMENT_BYTES))
        padded = np.concatenate([texts.data, np.zeros(SEGMENT_BYTES, np.uint8)])
        segments = sliding_window_view(padded, SEGMENT_BYTES)[
            texts.offsets[text_idx] + segment_idx * SEGMENT_BYTES
        ]
        segments *= (
            np.arange(SEGMENT_BYTES)
            < (sizes[text_idx] - segment_idx * SEGMENT_BYTES)[:, None]
        )
        segments = np.ascontiguousarray(segments.T)
        phrase_counts = [
            np.bincount(text_idx, count_phrases(edges, segments), len(sizes))
            for edges in self.automata
        ]
        alphabet = np.unique(
            np.concatenate([edges[edges[:, 0] == 0, 1] for edges in self.automata])
        )
        return (
            np.array([*phrase_counts, sizes])
            * np.log2(np.array([*self.reference_bytes, len(alphabet)]) + 1)[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            bits = self.bits(TextBuffer.of(normalize_to_letters(texts)))
            odds = np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            lang_idx = np.where(has_letter, bits[:-1].argmin(axis=0), lang_idx)
            score = np.where(
                has_letter, odds[:-1].max(axis=0) / odds.sum(axis=0), score
            )
        lang_pred = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])


def train_language_model(
    labelled_df: DataFrame,
    sample_texts: int = 256,
    reference_bytes: int = 32_768,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and a ``text`` containing at least one letter.

    Each language's reference is drawn evenly from up to ``sample_texts`` distinct texts, sampled by hash, and is capped
    at ``reference_bytes``. An automaton takes about 25 bytes per reference byte and is sent to every task, so more
    than ``max_languages`` languages raises ``ValueError``. If no rows qualify, the model has no languages.
    """
    text, text_hash = F.col("text"), F.col("draw")
    training_df = labelled_df.select(
        F.col("lang").cast("string"), text, F.xxhash64(text).alias("draw")
    )
    training_df = training_df.filter(
        F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    )
    counts = (
        training_df.groupBy("lang")
        .agg(F.count_distinct(text_hash))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not counts:
        return LanguageModel((), (), ())

    def build_automaton(sample: pa.Table) -> pa.Table:
        passages = normalize_to_letters(
            sample.sort_by("draw")["passage"][:sample_texts].combine_chunks()
        ).to_pylist()
        bytes_per_passage = max(1, reference_bytes // len(passages) - 1)
        reference = b"".join(
            passage[:bytes_per_passage] + b" " for passage in passages
        )[:reference_bytes]
        edges = build_suffix_automaton(reference).tobytes()
        return pa.table(
            {"lang": sample["lang"][:1], "size": [len(reference)], "edges": [edges]}
        )

    # Hashes are uniformly distributed, so each language's cutoff keeps well over the requested number of texts.
    hash_cutoffs = [
        (lang, min(2**64 * (2 * sample_texts + 64) // count, 2**64 - 1) - 2**63)
        for lang, count in counts
    ]
    hash_cutoff = F.create_map(
        *[F.lit(value) for row in hash_cutoffs for value in row]
    )[F.col("lang")]
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length(text) - _PASSAGE_CHARS + 1, F.lit(1))
    ).cast("int")
    passage = F.make_valid_utf8(F.substring(text, start, _PASSAGE_CHARS)).alias(
        "passage"
    )
    sample_df = (
        training_df.filter(text_hash <= hash_cutoff)
        .select("lang", text_hash, passage)
        .distinct()
    )
    automata = (
        sample_df.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, size long, edges binary")
        .collect()
    )
    languages, sizes, edges = zip(*sorted(automata))
    return LanguageModel(
        languages,
        sizes,
        tuple(np.frombuffer(data, np.int32).reshape(-1, 3) for data in edges),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the full ``text``, to every row of ``docs``, including duplicates.

    The score, from 0 to 1, is the predicted language's odds normalized over all languages and a no-language baseline.
    Ties are broken by language name. Null texts, texts without letters, and all texts under a model with no languages
    get ``und`` and 0. Existing columns with these two names are replaced; all others pass through. No shuffle is needed.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            pa.table({"text": texts}).to_batches(), limit=_PARSE_BATCH_SIZE
        )
        return pa.concat_arrays([model.predict(chunk["text"]) for chunk in chunks])

    configure_arrow_batch_size(docs.sparkSession)
    # Wrap the UDF in a generator expression so that a downstream filter on the prediction does not evaluate it again.
    prediction = F.inline(F.array(predict_language(F.make_valid_utf8(text_or_empty()))))
    return docs.drop("lang_pred", "score").select("*", prediction)
