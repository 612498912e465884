"""JSON parsing and serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowloom.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPARSE_JSON_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC"}


def to_camel_case(name: str) -> str:
    """Convert a column name to its camelCase JSON key: ``block_start_time`` becomes ``blockStartTime``."""
    head, *rest = name.split("_")
    return head + "".join(word.capitalize() for word in rest)


def to_sparse_json(value: ColumnOrName) -> Column:
    """Serialize to compact JSON, omitting null fields at every level and leaving non-ASCII characters unescaped."""
    return F.to_json(value, _SPARSE_JSON_OPTIONS)


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object into a struct, returning null for any other input. Missing or mistyped fields are null.

    Spark's parser returns partial results for truncated input and ignores content after the first value. To reject
    both, the input is first validated by embedding it in a wrapper object whose trailing sentinel field is reached
    only if the JSON is well formed. It is then parsed as a single-element array.
    """
    text = as_column(text)
    wrapper = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":true}')),
        "end boolean",
        _STRICT_JSON_OPTIONS,
    )
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    return F.when(wrapper["end"], F.get(elements, 0))
