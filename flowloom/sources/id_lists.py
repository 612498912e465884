"""Parse manually maintained lists of session ids, and export ids as CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.text import WHITE_SPACE, null_to_empty, strip
from flowloom.schemas import TEXT, make_schema
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import create_local_df

# Column headers that may be included when ids are pasted from a spreadsheet.
HEADER_WORDS = ("sessionid", "session_id", "id", "usersessionid")

CSV_HEADER = "sessionId"
_CSV_VERBATIM_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class NoSessionsError(LookupError):
    """Raised when there are no sessions to process."""


def read_id_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 text files as lines for ``parse_id_list``. Line ids increase within a file split but have gaps."""
    lines_df = spark.read.text(list(paths))
    return lines_df.select(
        *alias_columns(
            line_id=F.monotonically_increasing_id(), line_text=F.col("value")
        )
    )


def parse_id_list(lines_df: DataFrame, extra_ids: Iterable[str] = ()) -> DataFrame:
    """Return the distinct ids in a list and in ``extra_ids``, with their occurrence count and first line in the list.

    An id is a line's first comma-separated field, stripped of whitespace and quotes. Blank lines, ``#`` comments and
    column headers are skipped. Raises ``NoSessionsError`` if no ids remain.
    """
    parsed_id = F.btrim(
        F.btrim(strip(F.substring_index("line_text", ",", 1)), F.lit('"')), F.lit("'")
    )
    session_id = F.col("session_id")
    ids_df = lines_df.select(parsed_id.alias("session_id"), "line_id").filter(
        (session_id != "")
        & ~session_id.startswith("#")
        & ~F.lower(session_id).isin(*HEADER_WORDS)
    )
    extra_rows = [
        (stripped_id,)
        for extra_id in extra_ids
        if (stripped_id := extra_id.strip(WHITE_SPACE))
    ]
    if not extra_rows and ids_df.isEmpty():
        raise NoSessionsError("the list holds no session id")
    return (
        ids_df.unionByName(
            create_local_df(
                lines_df.sparkSession, extra_rows, make_schema(session_id=TEXT)
            ),
            allowMissingColumns=True,
        )
        .groupBy("session_id")
        .agg(
            *alias_columns(mentions=F.count("line_id"), first_line_id=F.min("line_id"))
        )
    )


def write_id_csv(ids_df: DataFrame, folder: HadoopFolder) -> DataFrame:
    """Write the non-null ``session_id`` values as CSV, overwriting any previous output, and read them back."""
    export_df = ids_df.select(F.col("session_id").alias(CSV_HEADER))
    export_df.write.mode("overwrite").options(**_CSV_VERBATIM_OPTIONS).csv(
        folder.claim().path
    )
    stored_df = (
        ids_df.sparkSession.read.schema(export_df.schema)
        .options(**_CSV_VERBATIM_OPTIONS)
        .csv(folder.path, multiLine=True)
    )
    return stored_df.select(null_to_empty(CSV_HEADER).alias("session_id"))
