"""Delivery in requests of several records.

The destination accepts or rejects a request as a whole. A rejected request is halved
and sent again until every record that is rejected was rejected alone, so one bad record
doesn't keep the others from arriving.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.operators import outbox as ob
from crmflow.plans.sync import SEND_SCHEMA, numbered
from crmflow.sinks.outbox import Outbox, ReceiptLog

Record = tuple[str, str]


class BulkTransport(Protocol):
    """Sends ``(profile_key, payload)`` records in one request; runs on the executors.
    Returns whether all were accepted, and the error text if not. An exception counts as a rejection."""

    def send(self, records: list[Record]) -> tuple[bool, str | None]: ...


def requests(records: Iterator[Record], max_records: int, max_bytes: int) -> Iterator[list[Record]]:
    """Consecutive records in requests within both limits; a payload above
    ``max_bytes`` goes alone."""
    request: list[Record] = []
    held = 0
    for record in records:
        size = len(record[1].encode())
        if request and (len(request) == max_records or held + size > max_bytes):
            yield request
            request, held = [], 0
        request.append(record)
        held += size
    if request:
        yield request


def settle(request: list[Record], transport: BulkTransport) -> Iterator[tuple[str, bool, str | None, int]]:
    """``(profile_key, ok, error, size of the request that settled it)`` for each record."""
    waiting = [request]
    while waiting:
        part = waiting.pop()
        try:
            ok, error = transport.send(part)
        except Exception as exc:
            ok, error = False, f"{type(exc).__name__}: {exc}"
        if ok or len(part) == 1:
            yield from ((key, bool(ok), None if ok else error, len(part)) for key, _ in part)
        else:
            half = len(part) // 2
            waiting += [part[half:], part[:half]]


def send_in_requests(records: DataFrame, transport: BulkTransport, max_records: int, max_bytes: int) -> DataFrame:
    """Receipts for ``(run_id, profile_key, payload, attempt)`` rows of one run, with
    ``request_records``. Lazy: every action on the result sends again, so write it once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        about: dict[str, tuple] = {}

        def read() -> Iterator[Record]:
            for batch in batches:
                for run_id, key, payload, attempt in zip(batch["run_id"], batch["profile_key"], batch["payload"], batch["attempt"]):
                    about[key] = run_id, attempt
                    yield key, payload

        for request in requests(read(), max_records, max_bytes):
            out = []
            for key, ok, error, size in settle(request, transport):
                run_id, attempt = about.pop(key)
                out.append((run_id, key, ok, error, attempt, pd.Timestamp.now(tz="UTC").tz_localize(None), size))
            yield pd.DataFrame(out, columns=["run_id", "profile_key", "ok", "error", "attempt", "received_at", "request_records"])

    return records.mapInPandas(run, f"{SEND_SCHEMA}, request_records int")


def batched_sync(
    payloads: DataFrame, outbox: Outbox, receipts: ReceiptLog, run_id: str, transport: BulkTransport,
    max_records: int = 50, max_bytes: int = 100_000,
) -> DataFrame:
    """Stage ``payloads`` as ``run_id``, unless that was done before, and send what has no
    accepted receipt yet. Returns ``(run_id, profile_key, delivered, error, request_records)``.

    ``receipts`` must keep the column ``request_records``.
    """
    if not outbox.is_staged(run_id):
        outbox.stage(payloads.select("profile_key", "payload"), run_id)
    todo = ob.pending(outbox.records(run_id), receipts.read().where(F.col("run_id") == run_id)).select(*ob.RECORD, "payload")
    receipts.append(send_in_requests(numbered(todo, receipts, run_id), transport, max_records, max_bytes))
    last = receipts.read().where(F.col("run_id") == run_id).groupBy(*ob.RECORD).agg(
        F.max_by(F.struct("ok", "error", "request_records"), F.struct("ok", "attempt")).alias("r")
    )
    return last.select(*ob.RECORD, F.col("r.ok").alias("delivered"), "r.error", "r.request_records")
