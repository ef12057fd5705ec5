"""Column expressions on single values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crmflow import functions as fx
from crmflow.session import configure


def value(spark, kind, text, expression):
    return configure(spark).createDataFrame([(text,)], f"x {kind}").select(expression(F.col("x"))).first()[0]


# Deliberately broken JSON, made up for the test.
@pytest.mark.parametrize("text, kind", [
    ('{"a":1}', "object"), ('{"a":1} x', "unparsable"), ('{"a":1}{"a":2}', "unparsable"), ("1,2", "unparsable"),
    ('1,"w":2', "unparsable"), ("[1]", "array"), ("null", "null"), ("1 2", "unparsable"), ("", "unparsable"), (None, None),
    (' {"a":1}\n', "object"),
])
def test_json_kind_reads_the_whole_text(spark, text, kind):
    assert value(spark, "string", text, fx.json_kind) == kind


def test_login_flag_needs_valid_json(spark):
    assert value(spark, "string", '{"qq":1}', lambda c: fx.json_key_truthy(c, "qq")) is True
    assert value(spark, "string", '{"qq":1} x', lambda c: fx.json_key_truthy(c, "qq")) is False


@pytest.mark.parametrize("kind, given, present, guest", [
    ("string", "guest1", True, False), ("string", "12", True, True), ("string", "0", True, False), ("string", "", False, False),
    ("string", "7d", True, False), ("string", "NaN", True, False), ("string", " 7 ", True, True), ("string", "-1", True, False), ("double", 0.0, False, False),
    ("bigint", 7, True, True), ("bigint", -1, True, False), ("bigint", 0, False, False), ("bigint", None, False, False),
])
def test_ids_may_be_numbers_or_text(spark, kind, given, present, guest):
    assert value(spark, kind, given, fx.id_present) is present
    assert value(spark, kind, given, fx.is_from_guest) is guest


@pytest.mark.parametrize("given, whole", [("12.90", 12), (" -3.7 CNY", -3), ("7", 7), ("x7", None), ("", None), (None, None)])
def test_text_amounts_keep_their_leading_integer(spark, given, whole):
    assert value(spark, "string", given, fx.truncate_amount) == whole


@pytest.mark.parametrize("kind, given, whole", [
    ("double", 12345678.9, 12345678), ("double", -0.00001, 0), ("double", -3.7, -3), ("decimal(18,2)", Decimal("-12.90"), -12),
    ("bigint", 5, 5), ("double", None, None),
])
def test_numeric_amounts_are_cut_toward_zero(spark, kind, given, whole):
    assert value(spark, kind, given, fx.truncate_amount) == whole
