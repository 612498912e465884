"""Schemas of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
BYTES = BinaryType()
TEXT_ARRAY = ArrayType(TEXT)


def make_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``fields``. For duplicate names, the last type wins."""
    field_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


ACTION_SCHEMA = make_schema(
    session_id=TEXT,
    user_id=TEXT,
    action_name=TEXT,
    start_time=LONG,
    end_time=LONG,
    action_type=TEXT,
    duration=LONG,
    frontend_time=LONG,
    network_time=LONG,
    server_time=LONG,
    target_url=TEXT,
    request_error_count=LONG,
    javascript_error_count=LONG,
    apdex=TEXT,
    visually_complete_time=LONG,
    dom_interactive_time=LONG,
    session_action_count=LONG,
    session_total_errors=LONG,
    session_duration=LONG,
    bounce=FLAG,
    browser_type=TEXT,
    country=TEXT,
    city=TEXT,
)

# Actions have no primary key, so rows that match on all source columns are treated as duplicates.
SOURCE_COLUMNS = tuple(ACTION_SCHEMA.names)
REQUIRED_COLUMNS = SOURCE_COLUMNS[: SOURCE_COLUMNS.index("target_url") + 1]
TIMING_COLUMNS = ("frontend_time", "network_time", "server_time")

RAW_ACTIONS_SCHEMA = make_schema(ACTION_SCHEMA, arrived_at=INSTANT)
STAGED_ACTIONS_SCHEMA = make_schema(make_schema(chunk_id=LONG), ACTION_SCHEMA)

USER_SESSIONS = make_schema(
    session_id=TEXT,
    user_id=TEXT,
    start_time=LONG,
    end_time=LONG,
    duration=LONG,
    user_action_count=LONG,
    total_error_count=LONG,
    bounce=FLAG,
    browser_type=TEXT,
    country=TEXT,
    city=TEXT,
    arrived_at=INSTANT,
)

_MANIFEST_ENTRY_FIELDS = make_schema(
    source_mark=TEXT,
    query_fingerprint=TEXT,
    start_ms=LONG,
    end_ms=LONG,
    row_count=LONG,
    fetched_at=INSTANT,
)
DAY_MANIFEST = make_schema(
    make_schema(local_day=DATE, kind=TEXT), _MANIFEST_ENTRY_FIELDS
)
CHUNK_MANIFEST = make_schema(
    make_schema(chunk_id=LONG), _MANIFEST_ENTRY_FIELDS, chunk_label=TEXT
)

API_PAGES = make_schema(
    page_id=LONG,
    fetch_id=LONG,
    range_start_ms=LONG,
    range_end_ms=LONG,
    start_ms=LONG,
    end_ms=LONG,
    page_size=INT,
    http_status=INT,
    fetched_at=INSTANT,
    body=TEXT,
)

SESSION_ID_LINES = make_schema(line_id=LONG, line_text=TEXT)
COLLECTOR_LINES = make_schema(receipt_id=LONG, received_at=INSTANT, line_text=TEXT)

FUNNEL_STEPS = make_schema(
    entry_no=LONG,
    step_index=INT,
    pagina=TEXT,
    step_label=TEXT,
    patterns=TEXT_ARRAY,
    target_url=TEXT,
    match_exact=FLAG,
    can_repeat=FLAG,
)
CATEGORY_KEYWORDS = make_schema(category=TEXT, keywords=TEXT_ARRAY)

SHIP_LEDGER = make_schema(local_day=DATE, shipped_at=INSTANT, n_flussi=LONG)
SHIP_WATERMARK = make_schema(last_settled_day=DATE)

FLOW = make_schema(
    flusso_id=TEXT,
    user_id=TEXT,
    local_day=DATE,
    session_ids=TEXT_ARRAY,
    session_id=TEXT,
    n_actions=LONG,
    n_unique_actions=LONG,
    duration_s=DOUBLE,
    active_s=DOUBLE,
    dead_time_s=DOUBLE,
    max_step=INT,
    n_steps=INT,
    completed=FLAG,
    abandoned=FLAG,
    request_errors=LONG,
    js_errors=LONG,
    total_errors=LONG,
    has_error=FLAG,
    categorie_beni=TEXT,
)
PAGE_BUDGET = make_schema(
    elapsed_seconds=DOUBLE,
    machine_seconds=DOUBLE,
    user_seconds=DOUBLE,
    frontend_seconds=DOUBLE,
    network_seconds=DOUBLE,
    server_seconds=DOUBLE,
    action_count=LONG,
)

# Flow event schema as stored by the collector. Version 4 is identical except that it lacks the three target structs.
EVENT_VERSION = 5
EVENT_TARGET = make_schema(
    elapsedSeconds=DOUBLE,
    machineSeconds=DOUBLE,
    userSeconds=DOUBLE,
    frontendSeconds=DOUBLE,
    networkSeconds=DOUBLE,
    serverSeconds=DOUBLE,
    actionCount=LONG,
)
EVENT_ACTION = make_schema(
    seq=INT,
    sessionId=TEXT,
    startTime=LONG,
    actionKey=TEXT,
    actionType=TEXT,
    duration=LONG,
    frontendTime=LONG,
    networkTime=LONG,
    serverTime=LONG,
)
EVENT_STEP = make_schema(
    stepIndex=INT,
    stepLabel=TEXT,
    pagina=TEXT,
    actionCount=LONG,
    firstStartTime=LONG,
    lastEndTime=LONG,
    actions=ArrayType(EVENT_ACTION),
)
EVENT = make_schema(
    eventId=TEXT,
    version=INT,
    flussoId=TEXT,
    userId=TEXT,
    day=TEXT,
    blockStartTime=LONG,
    blockEndTime=LONG,
    sessionIds=TEXT_ARRAY,
    categories=TEXT_ARRAY,
    browserType=TEXT,
    country=TEXT,
    city=TEXT,
    bounce=FLAG,
    nOccurrences=LONG,
    nUniqueActions=LONG,
    nSteps=INT,
    maxStep=INT,
    durationSeconds=DOUBLE,
    activeSeconds=DOUBLE,
    deadTimeSeconds=DOUBLE,
    completed=FLAG,
    abandoned=FLAG,
    requestErrors=LONG,
    javascriptErrors=LONG,
    totalErrors=LONG,
    hasError=FLAG,
    salva=EVENT_TARGET,
    stampa=EVENT_TARGET,
    firma=EVENT_TARGET,
    steps=ArrayType(EVENT_STEP),
)

TABLES = {
    "raw_actions": RAW_ACTIONS_SCHEMA,
    "user_sessions": USER_SESSIONS,
    "staged_actions": STAGED_ACTIONS_SCHEMA,
    "chunk_manifest": CHUNK_MANIFEST,
    "day_manifest": DAY_MANIFEST,
    "api_pages": API_PAGES,
    "session_id_lines": SESSION_ID_LINES,
    "collector_lines": COLLECTOR_LINES,
    "funnel_steps": FUNNEL_STEPS,
    "category_keywords": CATEGORY_KEYWORDS,
    "ship_ledger": SHIP_LEDGER,
    "ship_watermark": SHIP_WATERMARK,
}
