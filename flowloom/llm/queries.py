"""Queries that run each corpus operator on a directory of ``<name>.parquet`` tables, with digests replacing full texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.llm.corpus import materialize_lookup_table, text_or_empty
from flowloom.llm.decontamination import find_leaks
from flowloom.llm.html import (
    extract_main_text,
    labelled_by_landmarks,
    labelled_layouts,
    train_extractor,
)
from flowloom.llm.jaccard_join import find_near_duplicate_groups
from flowloom.llm.language_id import train_language_model, with_language
from flowloom.llm.packing import pack_documents
from flowloom.llm.pii import find_pii, labelled_sentences, train_pii_model
from flowloom.llm.quality import evaluate_quality
from flowloom.llm.substring_dedup import remove_repeated_words
from flowloom.llm.suffix_dedup import remove_repeated_bytes
from flowloom.llm.url_filter import ALLOW, BLOCK, evaluate_urls, extract_path

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base rule matches, plus all PII spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.array_size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_spans = find_pii(
        read_table(spark, data_dir, "documents"),
        train_pii_model(labelled_sentences(spark)),
    )
    return pii_spans.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        *alias_columns(
            base_sha256=F.sha2(format_spans(F.col("base")), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_bytes", "n_removed"),
        *alias_columns(
            n_spans=F.array_size("spans").cast("long"), kept_sha256=F.sha2("kept", 256)
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the corpus's HTML landmarks and on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    model = train_extractor(
        labelled_by_landmarks(pages).unionByName(labelled_layouts(spark))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and most similar item with its word offsets."""
    docs = read_table(spark, data_dir, "documents")
    best_match = F.max_by(
        F.struct("item_id", "similarity", "start", "end"),
        F.struct("similarity", -F.col("item_id")),
    )
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        *alias_columns(n_items=F.count("*"), closest=best_match)
    )
    contamination_columns = alias_columns(
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id", *contamination_columns, "closest.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed.

    A page takes its label from the document whose id ends the URL path, and is good if that document is high quality
    and not toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract(
        extract_path(text_or_empty("url")), r"/([0-9]+)(?:/|\.html)?\z", 1
    ).try_cast("long")
    is_good = F.bool_and((F.col("quality") == 1) & (F.col("toxic") == 0))
    labels = materialize_lookup_table(
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_good.alias("good"))
    )
    return evaluate_urls(
        pages,
        pages.select("url", url_doc_id.alias("doc_id"))
        .distinct()
        .join(labels, "doc_id"),
        URL_RULES,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after removing its source's boilerplate lines."""
    quality_results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_results.withColumn(
        "n_removed_lines", F.array_size("removed_lines").cast("long")
    ).drop("removed_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that appear in an earlier document."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 1024-token sequences."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), get_default_tokenizer_file()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )
