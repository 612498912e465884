"""Parsing of the collector's JSON lines, which mix event versions and include duplicates and malformed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, VariantType

from flowloom.functions.columns import with_pushdown_barrier, alias_columns
from flowloom.functions.documents import parse_json_object
from flowloom.schemas import EVENT, TEXT, make_schema

VALID = "valid"

ENVELOPE = make_schema(
    host=TEXT, source=TEXT, sourcetype=TEXT, index=TEXT, time=DecimalType(19, 3)
)

# The id is parsed as a variant because a string field would also accept a number or an object.
_EVENT_IDENTITY_SCHEMA = make_schema(
    eventId=VariantType(), version=EVENT["version"].dataType, day=TEXT
)

# Reject year 0000, which Spark accepts but is not a valid calendar year.
_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_lines(
    lines_df: DataFrame, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Parse and validate each ``line_text``, recording the outcome in ``verdict``. Supports streaming DataFrames.

    A line is ``malformed`` unless it is a single JSON object, and ``invalid`` unless its event has a string id, an
    integer version and a valid date. Valid lines get ``event_id``, ``version``, ``local_day``, and ``envelope`` and
    ``event`` structs. Only the id, version, day and requested ``fields`` are parsed; omitting ``steps`` saves most work.
    """
    projected_schema = StructType(
        [EVENT[name] for name in fields if name not in _EVENT_IDENTITY_SCHEMA.names]
    )
    parsed = with_pushdown_barrier(
        parse_json_object(
            "line_text",
            make_schema(
                ENVELOPE, event=make_schema(_EVENT_IDENTITY_SCHEMA, projected_schema)
            ),
        )
    )
    event = F.col("_parsed.event")
    identity_cols = {
        "event_id": F.when(
            F.schema_of_variant(event["eventId"]) == "STRING",
            event["eventId"].cast("string"),
        ),
        "version": event["version"],
        "local_day": F.when(
            event["day"].rlike(_DAY_PATTERN), event["day"].try_cast("date")
        ),
    }
    is_valid = (
        F.isnotnull("event_id") & F.isnotnull("version") & F.isnotnull("local_day")
    )
    output_cols = {name: F.col(name) for name in identity_cols} | {
        "envelope": F.col("_parsed").dropFields("event"),
        "event": event.withField("eventId", F.col("event_id")),
    }
    validation_status = (
        F.when(F.isnull("_parsed"), "malformed")
        .when(is_valid, VALID)
        .otherwise("invalid")
    )
    return (
        lines_df.withColumn("_parsed", parsed)
        .withColumns(identity_cols)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in output_cols.items()}
            | {"verdict": validation_status}
        )
        .drop("_parsed")
    )


def parse_valid_lines(
    lines_df: DataFrame, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Parse lines with ``parse_lines`` and return only the valid rows."""
    return parse_lines(lines_df, fields).filter(F.col("verdict") == VALID)


def deduplicate_events(valid_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest record per ``event_id``, with a ``deliveries`` count and ``extra_aggs`` over all its records."""
    record = F.struct("received_at", "receipt_id", "version", "local_day", "event")
    latest_record = F.max_by(record, F.struct("received_at", "receipt_id"))
    per_event_df = valid_df.groupBy("event_id").agg(
        *alias_columns(kept=latest_record, deliveries=F.count("*"), **extra_aggs)
    )
    return per_event_df.select("event_id", "kept.*", "deliveries", *extra_aggs)


def parse_unique_events(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Parse and deduplicate the valid events in ``lines_df``, including the given ``fields`` in the ``event`` struct."""
    return deduplicate_events(parse_valid_lines(lines_df, fields))
