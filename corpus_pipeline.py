"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the documents table schema. Each stage's output is written to shared storage and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.llm.corpus import deduplicate_by_id, exclude_ids
from flowloom.llm.decontamination import find_leaks
from flowloom.llm.jaccard_join import find_near_duplicate_groups
from flowloom.llm.language_id import train_language_model, with_language
from flowloom.llm.packing import pack_documents
from flowloom.llm.pii import labelled_sentences, redact_pii, train_pii_model
from flowloom.llm.queries import get_default_tokenizer_file, read_table
from flowloom.scratch import ScratchDirectory

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose top language probability is below ``MIN_LANGUAGE_SCORE``, including texts with no letters.

    The model is trained on the labelled documents. If there are none, no rows are filtered out.
    Each row is scored independently, regardless of its id.
    """
    model = train_language_model(docs)
    if model.languages:
        docs = with_language(docs, model).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return docs.select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Keeps all blank texts, deduplicates by id and drops null ids."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    return exclude_ids(
        docs,
        find_near_duplicate_groups(docs).filter(
            F.col("doc_id") != F.col("component_id")
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keeps blank texts, deduplicates by id and drops null ids."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    return exclude_ids(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type and recompute ``n_chars``. Keeps null texts, deduplicates by id and drops null ids."""
    redacted = redact_pii(
        docs.select(DOCUMENT_COLUMNS), train_pii_model(labelled_sentences(spark))
    )
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks and their token ids, packed into 1024-token sequences by ``pack_documents``."""
    return pack_documents(docs, get_default_tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. A stage's table is removed once the next one is stored."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = ScratchDirectory(spark, "corpus-pipeline")
    previous_name = None
    for name, stage in STAGES:
        docs = scratch_dir.keep(stage(spark, docs, sf_dir), name)
        if previous_name:
            scratch_dir.remove(scratch_dir.path(previous_name))
        previous_name = name
    return docs
