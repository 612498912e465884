"""Flow IDs, event IDs, pseudonymization and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column

EVENT_ID_PREFIX = "f:"
HASH_DIGITS = 16


def build_flow_id(
    user: ColumnOrName, day: ColumnOrName, attempt_number: ColumnOrName
) -> Column:
    """Build the flow ID ``{user}_{YYYYMMDD}_{n}`` for a user's n-th attempt of the day."""
    date_digits = F.replace(as_column(day).cast("string"), F.lit("-"))
    return F.concat_ws("_", user, date_digits, as_column(attempt_number).cast("string"))


def event_id(flusso_id: ColumnOrName) -> Column:
    """Build a flow's event ID. It is deterministic, so receivers can deduplicate replayed events."""
    return F.concat(F.lit(EVENT_ID_PREFIX), flusso_id)


def flow_id_day(flusso_id: ColumnOrName) -> Column:
    """Extract the date from a flow ID as ``YYYY-MM-DD``, or null if absent. The date is not validated."""
    date_digits = F.regexp_extract(flusso_id, r"_([0-9]{8})_[^_]*\z", 1)
    return F.when(
        date_digits != "", F.regexp_replace(date_digits, "(....)(..)(..)", "$1-$2-$3")
    )


def hash_user_id(user: ColumnOrName) -> Column:
    """Pseudonymize a user ID as the first 16 hex digits of its SHA-1 hash. Null and empty IDs pass through."""
    user = as_column(user)
    return F.when(user != "", F.substring(F.sha1(user), 1, HASH_DIGITS)).otherwise(user)


def extract_flow_id_user(flusso_id: ColumnOrName) -> Column:
    """Extract the user ID, which may itself contain ``_``, from a flow ID."""
    return F.regexp_replace(flusso_id, r"_[^_]*_[^_]*\z", "")


def hash_flow_id(flusso_id: ColumnOrName) -> Column:
    """Replace the user ID within a flow ID with its hash."""
    return F.concat(
        hash_user_id(extract_flow_id_user(flusso_id)),
        F.lit("_"),
        F.substring_index(flusso_id, "_", -2),
    )


def query_fingerprint(query: ColumnOrName) -> Column:
    """Return the first 16 hex digits of the SHA-256 hash of a source query string."""
    return F.substring(F.sha2(query, 256), 1, HASH_DIGITS)


def row_fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the values in ``columns``. Null and the empty string hash differently."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)
    )
