"""At-least-once delivery of flow events from the executors to an HTTP event collector.

A retried task resends its batches. Event ids are deterministic, so the receiver can deduplicate them.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.functions.columns import alias_columns
from flowloom.operators.batching import BatchLimits
from flowloom.operators.events import Envelope
from flowloom.schemas import DATE, LONG, TEXT, make_schema
from flowloom.sources.http import request

# HTTP status codes for transient failures, after which the batch is retried.
RETRY_STATUSES = (429, 500, 502, 503, 504)

CollectorConnection = Callable[[bytes, Mapping[str, str]], int | None]
"""Posts a body with headers and returns the HTTP status, or ``None`` if there is no response. Must be picklable."""

_DELIVERY_RESULT_SCHEMA = make_schema(local_day=DATE, events=LONG, error=TEXT)


@dataclass(frozen=True)
class HttpCollector:
    """A connection that POSTs to ``url``."""

    url: str
    timeout_s: float = 60
    ca_file: str | None = None

    def __call__(self, body: bytes, headers: Mapping[str, str]) -> int | None:
        return request(self.url, headers, body, self.timeout_s, self.ca_file).status


@dataclass
class FolderCollector:
    """A connection that writes each batch to a file in a shared folder, to simulate shipping without a network.

    ``refuse_one_in`` simulates an overloaded collector by rejecting the first attempt of roughly one in N batches.
    ``refuse_day`` simulates an outage by rejecting every attempt for that day's batches.
    """

    path: str
    refuse_one_in: int = 0
    refuse_day: date | None = None
    _last_refused: str = field(default="", init=False, repr=False)

    def __call__(self, body: bytes, headers: Mapping[str, str]) -> int:
        if self.refuse_day:
            payload = gzip.decompress(body) if "Content-Encoding" in headers else body
            if f'"day":"{self.refuse_day}"'.encode() in payload:
                return 503
        digest = hashlib.sha256(body).hexdigest()[:32]
        if (
            self.refuse_one_in
            and int(digest, 16) % self.refuse_one_in == 0
            and digest != self._last_refused
        ):
            self._last_refused = digest
            return 503
        fs, folder = FileSystem.from_uri(self.path)
        fs.create_dir(folder)
        # Spark ignores file names that start with an underscore, so a partially written batch is never read.
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(body)
        fs.move(
            temp_path,
            f"{folder}/{digest}.jsonl"
            + (".gz" if "Content-Encoding" in headers else ""),
        )
        return 200

    def received(self, spark: SparkSession) -> DataFrame:
        """Return every received ``line_text`` with its ``batch_id``."""
        batch_id = F.substring_index("_metadata.file_name", ".", 1)
        return spark.read.text(self.path).select(
            *alias_columns(line_text=F.col("value"), batch_id=batch_id)
        )


class DeliveryResult(NamedTuple):
    """The delivery outcome for one day: the number of events accepted and the error, if any."""

    sent: int = 0
    error: str | None = None


@dataclass(frozen=True)
class CollectorClient:
    """A client that sends batched events to a collector. ``auth_scheme`` and ``channel_header`` are vendor-specific."""

    connection: CollectorConnection
    token: str = field(default="", repr=False)
    channel: str | None = None
    envelope: Envelope = Envelope()
    limits: BatchLimits = BatchLimits()
    compress: bool = True
    attempts: int = 3
    pause_s: float = 5
    auth_scheme: str = "Bearer"
    channel_header: str = "X-Request-Channel"

    def post(self, lines: list[bytes]) -> str | None:
        """Send one batch, retrying on ``RETRY_STATUSES``. Return ``None`` on success, otherwise an error message."""
        candidate_headers = {
            "Content-Type": "application/json",
            "Authorization": self.token and f"{self.auth_scheme} {self.token}",
            self.channel_header: self.channel,
            "Content-Encoding": self.compress and "gzip",
        }
        headers = {name: value for name, value in candidate_headers.items() if value}
        body = b"\n".join(lines)
        if self.compress:
            body = gzip.compress(body, compresslevel=4, mtime=0)
        status = self.connection(body, headers)
        for _ in range(self.attempts - 1):
            if status not in RETRY_STATUSES:
                break
            time.sleep(self.pause_s)
            status = self.connection(body, headers)
        return None if status == 200 else f"the collector answered with status {status}"

    def batches(self, lines: Iterator[bytes]) -> Iterator[list[bytes]]:
        """Pack lines greedily into batches, buffering at most ``limits.max_lines`` lines."""
        buffer: list[bytes] = []
        while buffer := buffer + list(
            itertools.islice(lines, self.limits.max_lines - len(buffer))
        ):
            batch_end = self.limits.ends(np.array([len(line) + 1 for line in buffer]))[
                0
            ]
            yield buffer[:batch_end]
            buffer = buffer[batch_end:]

    def send(self, events_df: DataFrame) -> dict[date, DeliveryResult]:
        """Wrap the output of ``flow_events`` in envelopes and send it; see ``send_lines``."""
        return self.send_lines(self.envelope.wrap(events_df))

    def send_lines(self, envelopes_df: DataFrame) -> dict[date, DeliveryResult]:
        """Send each JSON ``line``, batched by ``local_day`` so that no batch spans multiple days.

        Rejected batches are reported in the result rather than raised. Each task sends its days in order, stops
        sending after its first failed batch, and returns one result row per day.
        """
        arrow_schema = to_arrow_schema(_DELIVERY_RESULT_SCHEMA)

        def send_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for record_batch in record_batches
                for row in zip(*record_batch.to_pydict().values(), strict=True)
            )
            error = None
            for day, day_rows in itertools.groupby(rows, key=lambda row: row[0]):
                sent_count = 0
                for batch in self.batches(line for _, line in day_rows):
                    if error := error or self.post(batch):
                        break
                    sent_count += len(batch)
                yield pa.RecordBatch.from_pylist(
                    [{"local_day": day, "events": sent_count, "error": error}],
                    arrow_schema,
                )

        lines_df = envelopes_df.select(
            "local_day", F.col("line").cast("binary")
        ).sortWithinPartitions("local_day")
        results_by_day: dict[date, DeliveryResult] = {}
        for day, sent_count, error in lines_df.mapInArrow(
            send_partition, _DELIVERY_RESULT_SCHEMA
        ).collect():
            previous = results_by_day.get(day, DeliveryResult())
            results_by_day[day] = DeliveryResult(
                previous.sent + sent_count, previous.error or error
            )
        return results_by_day
