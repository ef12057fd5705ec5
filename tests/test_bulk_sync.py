"""Bulk delivery: limits, single rejection of bad records, and no second send of delivered ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import StructType

from crmflow.plans.bulk_sync import batched_sync, requests, settle
from crmflow.session import fresh_dir
from crmflow.sinks.outbox import Outbox, ReceiptLog


class Strict:
    """Rejects requests with a bad record and counts what it accepted."""

    def __init__(self, bad: set[str]):
        self.bad, self.accepted = bad, []

    def send(self, records):
        if any(key in self.bad for key, _ in records):
            return False, "invalid record"
        self.accepted += [key for key, _ in records]
        return True, None


def test_requests_keep_both_limits():
    rng = random.Random(4)
    records = [(str(i), "ü" * rng.choice([1, 10, 30, 80])) for i in range(300)]
    found = list(requests(iter(records), max_records=7, max_bytes=100))
    assert [r for request in found for r in request] == records
    for request, following in zip(found, [*found[1:], [("", "x" * 1000)]]):
        size = sum(len(p.encode()) for _, p in request)
        assert len(request) <= 7 and (size <= 100 or len(request) == 1)
        assert len(request) == 7 or size + len(following[0][1].encode()) > 100, "no request ends early"


@pytest.mark.parametrize("bad", [set(), {"0"}, {"3", "4", "12"}, {str(i) for i in range(13)}])
def test_only_bad_records_are_rejected_and_alone(bad):
    transport = Strict(bad)
    found = list(settle([(str(i), "{}") for i in range(13)], transport))
    assert sorted(k for k, *_ in found) == sorted(map(str, range(13)))
    assert all(ok == (key not in bad) and (ok or (error, size) == ("invalid record", 1)) for key, ok, error, size in found)
    assert len(transport.accepted) == len(set(transport.accepted)) == 13 - len(bad)


class NoThrees:
    def send(self, records):
        if any(key.endswith("3") for key, _ in records):
            raise ValueError("three")
        return True, None


class OnlyThrees:
    def send(self, records):
        return all(key.endswith("3") for key, _ in records), "delivered before"


def test_a_second_call_sends_only_what_was_rejected(spark):
    root = fresh_dir(spark, "bulk-test")
    outbox = Outbox(spark, f"{root}/outbox")
    log = ReceiptLog(spark, f"{root}/receipts", further=StructType().add("request_records", "integer"))
    payloads = spark.createDataFrame([(f"uid{i}", "{}") for i in range(40)], "profile_key string, payload string").coalesce(1)
    first = {r.profile_key: r for r in batched_sync(payloads, outbox, log, "007", NoThrees(), 8, 1000).collect()}
    assert len(first) == 40
    for key, r in first.items():
        assert r.delivered == (not key.endswith("3"))
        assert r.delivered or (r.error, r.request_records) == ("ValueError: three", 1)
    second = batched_sync(payloads, outbox, log, "007", OnlyThrees(), 8, 1000).collect()
    assert len(second) == 40 and all(r.delivered and r.error is None for r in second)
    assert log.read().count() == 44
