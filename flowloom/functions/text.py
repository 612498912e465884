"""String cleaning and normalization for names, tags and other text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, any_of, as_column

# Characters with the Unicode White_Space property. By default, Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Prefixes that the monitoring agent prepends to the path in load action names.
LOAD_PREFIXES = ("loading of page ", "loading of ")


def _starts_with_printable_ascii(text: Column) -> Column:
    """Check whether the first character is printable ASCII. This is the common case and 10x cheaper than a trim."""
    return text.between("!", "~")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-whitespace character. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (_starts_with_printable_ascii(text) | (strip(text) != ""))


def stripped_or_null(text: ColumnOrName) -> Column:
    """Strip the string, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Normalize a name or pattern for comparison by stripping and lowercasing it. Null becomes the empty string."""
    text = null_to_empty(text)
    is_stripped = _starts_with_printable_ascii(text) & _starts_with_printable_ascii(
        F.substring(text, -1, 1)
    )
    return F.lower(F.when(is_stripped, text).otherwise(strip(text)))


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the string starts with any of the literal, case-sensitive prefixes."""
    return any_of(as_column(text).startswith(prefix) for prefix in prefixes)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the string contains any of the literal, case-sensitive substrings."""
    return any_of(as_column(text).contains(substring) for substring in substrings)


def action_key(name: ColumnOrName) -> Column:
    """Normalize an action name into the grouping key shared by its variants.

    Lowercases the name, collapses double slashes and removes padding, the load prefix, the query string and
    trailing slashes, so ``Loading of page /A//b/?x=1`` becomes ``/a/b``.
    """
    without_prefix = F.regexp_replace(folded(name), f"^({'|'.join(LOAD_PREFIXES)})", "")
    path = F.replace(F.substring_index(without_prefix, "?", 1), F.lit("//"), F.lit("/"))
    return F.rtrim(strip(path), F.lit("/"))


def split_categories(text: ColumnOrName) -> Column:
    """Split a comma-separated string into its non-empty entries, returning null if there are none."""
    entries = F.array_remove(F.split(text, ","), "")
    return F.when(F.array_size(entries) > 0, entries)
