"""Train the block classifier and apply it to a DataFrame of pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import with_pushdown_barrier
from flowloom.llm.corpus import text_or_empty, configure_arrow_batch_size
from flowloom.llm.html.blocks import extract_leaf_blocks
from flowloom.llm.html.crf import ChainCrf, fit_crf

_BLOCKS_PER_CHAIN = 64


def _build_labelled_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"features": pa.list_(pa.int64()), "labels": pa.list_(pa.bool_())}
    )
    for batch in batches:
        chains = []
        for page in batch.to_pylist():
            texts, features = extract_leaf_blocks(page["html"])
            main_lines = set(page["text"].split("\n"))
            for start in range(0, len(texts), _BLOCKS_PER_CHAIN):
                block_slice = slice(start, start + _BLOCKS_PER_CHAIN)
                chains.append(
                    {
                        "features": features[block_slice],
                        "labels": [text in main_lines for text in texts[block_slice]],
                    }
                )
        yield pa.RecordBatch.from_pylist(chains, schema)


def train_extractor(labelled_pages: DataFrame, max_chains: int = 2000) -> ChainCrf:
    """Train a CRF on pages with ``html`` and main ``text`` (one block per line), skipping rows where either is null.

    Pages are split into chains of up to 64 blocks, and the model is fitted on at most ``max_chains``, sampled by hash.
    """
    chains = labelled_pages.select("html", "text").dropna()
    chains = chains.mapInArrow(
        _build_labelled_chains, "features array<long>, labels array<boolean>"
    )
    sample = (
        chains.orderBy(F.xxhash64("features", "labels")).limit(max_chains).collect()
    )
    if not sample:
        raise ValueError("the labelled pages hold no text to learn from")
    return fit_crf(*zip(*sample))


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``, one block per line.

    All rows are kept, including duplicates. Pages with null HTML or no main text get an empty string. An existing
    ``text`` column is replaced and all other columns pass through unchanged. No shuffle is required.
    """

    @F.arrow_udf("string")
    def main_text(html_column: pa.Array) -> pa.Array:
        parsed_pages = (extract_leaf_blocks(html.as_py()) for html in html_column)
        return pa.array(
            (
                "\n".join(compress(texts, model.decode(features)))
                for texts, features in parsed_pages
            ),
            pa.string(),
        )

    configure_arrow_batch_size(pages.sparkSession)
    text = with_pushdown_barrier(main_text(F.make_valid_utf8(text_or_empty("html"))))
    return pages.drop("text").select("*", text.alias("text"))
