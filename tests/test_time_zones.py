"""Timestamps are wall-clock times without zone: no result may depend on the
session time zone, including across daylight-saving gaps and overlaps."""

from __future__ import annotations

import datetime as dt

import pytest
from crmflow.functions import epoch_micros, from_epoch_micros, seconds_between

ZONES = ["UTC", "America/New_York"]


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda z: spark.conf.set("spark.sql.session.timeZone", z)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_arithmetic_ignores_daylight_saving(spark, zone):
    # a time inside the spring-forward gap and one inside the autumn overlap in New York
    times = [dt.datetime(2017, 3, 12, 2, 30, 0, 123456), dt.datetime(2017, 11, 5, 1, 30)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    for z in ZONES:
        zone(z)
        rows = df.select(epoch_micros("t").alias("m"), from_epoch_micros(epoch_micros("t")).alias("back"),
                         seconds_between("t", "t").alias("zero")).collect()
        epoch = dt.datetime(1970, 1, 1)
        assert [r["m"] for r in rows] == [(t - epoch) // dt.timedelta(microseconds=1) for t in times]
        assert [r["back"] for r in rows] == times and all(r["zero"] == 0 for r in rows)
