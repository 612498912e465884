"""Small test corpora. All text here is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "two words",
    "é 漢字 🙂   \x00 x",
    "a " * 400,
    "ab" * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "spans",
    "size",
    "start",
    "end",
    "count",
    "score",
    "host",
    "kept",
    "line",
    "group",
    "row",
    "rank",
    "kind",
)


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate random words of varying length, some containing non-ASCII letters."""
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return [
        f"{'wé'[word_id % 7 == 0]}{'o' * (word_id % 11)}{word_id}"
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def generate_corpus_with_duplicates(seed: int) -> dict[int, str | None]:
    """Generate exact duplicates, near-duplicates, edit chains, shared passages and periodic text, keyed by random ids."""
    rng = random.Random(seed)
    word_lists = [generate_words(rng, rng.randrange(1, 200)) for _ in range(25)]
    original = generate_words(rng, 120)
    shared_passage = generate_words(rng, 70)
    chain_doc = generate_words(rng, 150)
    word_lists += [original] * 12 + [
        apply_random_edits(rng, original, rng.randrange(1, 12)) for _ in range(30)
    ]
    for _ in range(20):
        excerpt = shared_passage[rng.randrange(12) : 70 - rng.randrange(12)]
        word_lists.append(
            generate_words(rng, rng.randrange(25), 4)
            + excerpt
            + generate_words(rng, rng.randrange(25), 4)
        )
        word_lists.append(chain_doc := apply_random_edits(rng, chain_doc, 4))
    word_lists += [
        generate_words(rng, period) * (130 // period) for period in (1, 2, 7, 30, 60)
    ]
    word_lists += [generate_words(rng, rng.randrange(1, 9), 2) for _ in range(30)]
    texts = [
        rng.choice([" ", " ", "\n", "  "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    doc_ids = [*rng.sample(range(-500, 500), len(texts) - 2), -(2**63), 2**63 - 1]
    rng.shuffle(doc_ids)
    return dict(zip(doc_ids, texts))


def make_documents_df(spark, texts, partitions: int = 3):
    """Create a ``doc_id``/``text`` DataFrame from a dict or pairs, with extra columns to test for name collisions."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(pairs), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Load the texts of the sample ``documents`` table, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
