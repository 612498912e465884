"""Build a ``Funnel`` from the manually maintained step and category tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.text import folded, null_to_empty
from flowloom.funnel import Funnel, Step, Variant

# Catalogues are embedded in the query plan as literals, so their size is checked on load.
MAX_CATALOG_ROWS = 2000


def normalize_catalog_entries(funnel_steps: DataFrame) -> DataFrame:
    """Normalise patterns and URL fragments for matching, and drop entries with no patterns."""
    return funnel_steps.select(
        "entry_no",
        "step_index",
        "pagina",
        "step_label",
        *alias_columns(
            patterns=F.array_remove(F.transform("patterns", folded), ""),
            url_fragment=F.lower(null_to_empty("target_url")),
            match_exact=F.coalesce("match_exact", F.lit(True)),
        ),
        "can_repeat",
    ).filter(F.array_size("patterns") > 0)


def step_variants(funnel_steps: DataFrame) -> DataFrame:
    """Return one row per matching rule of each step.

    A step's page, label and ``can_repeat`` come from its first entry. ``is_entry`` marks the lowest ``step_index``.
    """
    entries = normalize_catalog_entries(funnel_steps)
    step_columns = ("pagina", "step_label", "can_repeat")
    steps = entries.groupBy("step_index").agg(
        *[F.min_by(name, "entry_no").alias(name) for name in step_columns]
    )
    is_entry = F.col("step_index") == entries.agg(F.min("step_index")).scalar()
    return (
        entries.drop(*step_columns)
        .join(steps, "step_index")
        .select(*entries.columns, is_entry.alias("is_entry"))
    )


def _collect_catalog(catalog: DataFrame, catalog_name: str) -> list[Row]:
    rows = catalog.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(
            f"the {catalog_name} catalogue has more than {MAX_CATALOG_ROWS} rows"
        )
    return rows


def _load_steps(funnel_steps: DataFrame) -> tuple[Step, ...]:
    entries_by_step: dict[int, list[Row]] = {}
    for entry in sorted(
        _collect_catalog(normalize_catalog_entries(funnel_steps), "step"),
        key=lambda row: row.entry_no,
    ):
        entries_by_step.setdefault(entry.step_index, []).append(entry)
    return tuple(
        Step(
            index,
            entries[0].pagina,
            entries[0].step_label,
            tuple(
                Variant(tuple(e.patterns), e.match_exact, e.url_fragment, e.entry_no)
                for e in entries
            ),
            entries[0].can_repeat,
        )
        for index, entries in sorted(entries_by_step.items())
    )


def load_categories(category_keywords: DataFrame) -> dict[str, tuple[str, ...]]:
    """Map each goods category to its keywords, excluding null and empty ones."""
    rows = _collect_catalog(category_keywords, "category")
    return {
        row.category: tuple(word for word in row.keywords or () if word) for row in rows
    }


def load_funnel(
    funnel_steps: DataFrame, category_keywords: DataFrame | None = None, **settings
) -> Funnel:
    """Load the catalogues into a ``Funnel``; ``settings`` supplies its other fields, such as ``zone``."""
    categories = {} if category_keywords is None else load_categories(category_keywords)
    return Funnel(_load_steps(funnel_steps), categories, **settings)
