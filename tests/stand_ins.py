"""Test doubles for the source, the collector and job crashes. Connections are closures, so they are pickled by value for workers."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from unittest import mock
from flowloom.sources.collector import FolderCollector, CollectorClient


def make_folder_client(folder: Path, refusing: str | None = None) -> CollectorClient:
    """Return a client that writes to a folder. Batches containing the text ``refusing`` fail with a non-retryable error."""
    collector = FolderCollector(str(folder), refuse_one_in=2)

    def send_batch(body: bytes, headers: dict) -> int:
        return (
            400
            if refusing and refusing.encode() in gzip.decompress(body)
            else collector(body, headers)
        )

    return CollectorClient(send_batch, pause_s=0)


def read_received_events(folder: Path) -> list[dict]:
    """Return the events written to a collector's folder."""
    return [envelope["event"] for envelope in read_received_envelopes(folder)]


def read_received_envelopes(folder: Path) -> list[dict]:
    """Parse the gzipped JSON Lines batches in a collector's folder into event envelopes."""
    batches = (gzip.decompress(path.read_bytes()) for path in folder.glob("*.gz"))
    return [json.loads(line) for batch in batches for line in batch.splitlines()]


def read_received_ids(folder: Path) -> list[str]:
    """Return the sorted ids of the events written to a collector's folder."""
    return sorted(event["eventId"] for event in read_received_events(folder))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_call(target_class: type, method_name: str):
    """Return a context manager that patches the method to raise ``SimulatedCrash`` when called."""
    return mock.patch.object(target_class, method_name, side_effect=SimulatedCrash)
