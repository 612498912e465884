"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

from __future__ import annotations

import itertools
import re
import string
from collections import Counter

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def without_repeated_bytes(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, int, bytes]]:
    """Return the removed byte count, removed run count and remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data, width)
    )
    result = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if window_counts[window] > 1:
                removal_mask[start : start + width] = b"\1" * width
        num_runs = sum(flag for flag, _ in itertools.groupby(removal_mask))
        result[doc_id] = (
            sum(removal_mask),
            num_runs,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return result


def without_repeated_words(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, str]]:
    """Return the removed word count and remaining text for each document."""
    seen_windows, result = set(), {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        windows = sliding_windows(words, width)
        removed_positions = {
            start + k
            for start, window in enumerate(windows)
            if window in seen_windows
            for k in range(width)
        }
        result[doc_id] = len(removed_positions), " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        seen_windows.update(windows)
    return result


def build_shingle_sets(
    texts: dict[int, str | None], width: int = 5
) -> dict[int, frozenset]:
    """Return the set of word shingles for each document."""
    sequences = {
        doc_id: tuple(split_words((text or "").translate(_ASCII_LOWER)))
        for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(words and (sliding_windows(words, width) or [words]))
        for doc_id, words in sequences.items()
    }


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int = 75
) -> list[tuple[int, int, int, float]]:
    """Return (larger id, smaller id, intersection size, Jaccard similarity) for each pair that meets the threshold."""
    pairs = []
    for smaller_id, larger_id in itertools.combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[smaller_id] & shingle_sets[larger_id])
        union_size = (
            len(shingle_sets[smaller_id])
            + len(shingle_sets[larger_id])
            - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            pairs.append(
                (
                    larger_id,
                    smaller_id,
                    intersection_size,
                    intersection_size / union_size,
                )
            )
    return sorted(pairs)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_jaccard(
    texts: dict[int, str | None], threshold_percent: int = 75, width: int = 5
) -> dict[int, tuple[int, int]]:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate cluster."""
    shingle_sets = build_shingle_sets(texts, width)
    cluster_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold_percent)
    )
    return {
        doc_id: (len(shingles), cluster_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the PII spans matched by the base rules, ordered by start offset and then by rule order."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        start + k
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def phrase_count(text: bytes, reference: bytes) -> int:
    """Count the phrases in the greedy cross-parsing of ``text``; a byte absent from ``reference`` is its own phrase."""
    start = num_phrases = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, num_phrases = end, num_phrases + 1
    return num_phrases


def local_alignment_score(passage: list[int], item: list[int]) -> int:
    """Return the Smith-Waterman score, with 2 for a match and -1 for a mismatch or a gap."""
    scores = Counter()
    for (i, passage_token), (j, item_token) in itertools.product(
        enumerate(passage), enumerate(item)
    ):
        diagonal = scores[i - 1, j - 1] + (2 if passage_token == item_token else -1)
        scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values())
