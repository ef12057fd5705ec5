"""Declared schemas of every table the jobs read.

Built from type objects (not DDL text) so that importing this module needs no
Spark session, as on the executors' Python workers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BIGINT, STRING, TS = LongType(), StringType(), TimestampNTZType()

SHOP_CUSTOMER = _struct(
    ("seq", BIGINT), ("id", BIGINT), ("guest_id", BIGINT), ("first_name", STRING), ("last_name", STRING),
    ("mobile", STRING), ("tpps", STRING), ("email", STRING), ("password", STRING),
    ("created_at", TS), ("updated_at", TS),
)

SHOP_ORDER = _struct(
    ("id", BIGINT), ("customer_id", BIGINT), ("guest_id", BIGINT), ("status", STRING),
    ("deleted_at", TS), ("promoter_id", BIGINT), ("payment", DecimalType(18, 2)),
    ("created_at", TS), ("updated_at", TS),
)

ORDER_DETAIL = _struct(("id", BIGINT), ("project_id", BIGINT), ("project_slug", STRING))

PROJECT_TO_CATEGORY = _struct(("project_id", BIGINT), ("category_id", BIGINT))

CATEGORY = _struct(("id", BIGINT), ("slug", STRING))

PROMOTER = _struct(("id", BIGINT), ("username", STRING), ("created_at", TS))

SYNC_OUTBOX = _struct(("run_id", STRING), ("profile_key", STRING), ("payload", STRING), ("staged_at", TS))

SYNC_RECEIPT = _struct(
    ("run_id", STRING), ("profile_key", STRING), ("ok", BooleanType()), ("error", STRING),
    ("attempt", IntegerType()), ("received_at", TS),
)

PREBUILT_PROFILE = _struct(
    ("user_id", STRING), ("name", STRING), ("email", STRING), ("phone", STRING),
    ("custom_attributes", _struct(("guest_id", STRING), ("purchase_times", BIGINT))),
)

SCHEMAS: dict[str, StructType] = {
    "shop_customer": SHOP_CUSTOMER,
    "shop_order": SHOP_ORDER,
    "order_detail": ORDER_DETAIL,
    "project_to_category": PROJECT_TO_CATEGORY,
    "category": CATEGORY,
    "promoter": PROMOTER,
    "sync_outbox": SYNC_OUTBOX,
    "sync_receipt": SYNC_RECEIPT,
    "prebuilt_profile": PREBUILT_PROFILE,
    "counter_customer": SHOP_CUSTOMER,
}
