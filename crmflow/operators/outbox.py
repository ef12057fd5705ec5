"""Outbox and receipt analytics: what was staged, what the destination accepted.

The outbox holds one row per staging of a profile under a run id; restarts may
stage a key twice. Receipts hold one row per delivery attempt and may repeat,
arrive out of order, or name keys that were never staged. Every operator here
aggregates on ``(run_id, profile_key)`` before it joins, so joins meet one row
per record on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.expressions import json_kind, parse_json

RECORD = ["run_id", "profile_key"]


def latest_staging(outbox: DataFrame) -> DataFrame:
    """One row per (run_id, profile_key): payload and staged_at of the latest
    staging (largest staged_at, then largest payload), plus ``stagings``."""
    return (
        outbox.groupBy(*RECORD)
        .agg(F.max(F.struct("staged_at", "payload")).alias("_s"), F.count("*").alias("stagings"))
        .select(*RECORD, "_s.payload", "_s.staged_at", "stagings")
    )


def latest_undelivered(outbox: DataFrame, acked: DataFrame) -> DataFrame:
    """``latest_staging`` of the records that aren't in ``acked``. These are dropped first, by a
    hash of their keys, so that only payloads which are still to be delivered get sorted."""
    return latest_staging(outbox.join(acked.hint("shuffle_hash"), RECORD, "left_anti"))


def retained(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """The stagings worth keeping across runs, with their ``state``: per profile the
    newest one that was delivered, and the newest of all if it still awaits delivery.
    Older undelivered ones are replaced by a newer one."""
    acked = receipts.where(F.col("ok")).select(*RECORD).distinct().withColumn("_ok", F.lit("delivered"))
    marked = latest_staging(outbox).join(acked, RECORD, "left").withColumn("state", F.coalesce("_ok", F.lit("pending")))
    staging, order = F.struct("run_id", "payload", "staged_at", "state"), F.struct("staged_at", "run_id")
    newest = marked.groupBy("profile_key").agg(
        F.max_by(staging, order).alias("_last"), F.max_by(staging, F.when(F.col("_ok").isNotNull(), order)).alias("_sent")
    )
    kept = F.explode(F.array_distinct(F.array_compact(F.array("_last", "_sent")))).alias("_s")
    return newest.select("profile_key", kept).select("_s.run_id", "profile_key", "_s.payload", "_s.staged_at", "_s.state")


def receipt_stats(receipts: DataFrame) -> DataFrame:
    """Per (run_id, profile_key) of the receipts: ok and failed counts, first and
    last ok time, largest attempt and distinct attempts."""
    ok = F.coalesce(F.col("ok"), F.lit(False))
    failed = F.coalesce(~F.col("ok"), F.lit(False))
    return receipts.groupBy(*RECORD).agg(
        F.count("*").alias("receipts"),
        F.count_if(ok).alias("ok_receipts"),
        F.count_if(failed).alias("failed_receipts"),
        F.min(F.when(ok, F.col("received_at"))).alias("first_ok_at"),
        F.max(F.when(ok, F.col("received_at"))).alias("last_ok_at"),
        F.max("attempt").alias("max_attempt"),
        F.count_distinct("attempt").alias("attempts"),
        F.max_by(F.col("error"), F.when(failed, F.struct("received_at", "error"))).alias("last_error"),
    )


def acknowledged(receipts: DataFrame) -> DataFrame:
    """(run_id, profile_key, acked_at, ok_receipts) for records with an ok receipt."""
    return (
        receipts.where(F.col("ok"))
        .groupBy(*RECORD)
        .agg(F.min("received_at").alias("acked_at"), F.count("*").alias("ok_receipts"))
    )


def pending(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Staged records without an ok receipt of the same run, with the payload
    and staged_at of their latest staging."""
    acked = receipts.where(F.col("ok")).select(*RECORD).distinct()
    return latest_undelivered(outbox, acked).select(*RECORD, "payload", "staged_at")


def delivery_summary(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per run: staged keys, delivered keys, pending = staged - delivered, done."""
    staged = outbox.select(*RECORD).distinct()
    acked = receipts.where(F.col("ok")).select(*RECORD).distinct().withColumn("_ok", F.lit(True))
    return (
        staged.join(acked, RECORD, "left")
        .groupBy("run_id")
        .agg(F.count("*").alias("staged"), F.count_if(F.col("_ok").isNotNull()).alias("delivered"))
        .select(
            "run_id",
            "staged",
            "delivered",
            (F.col("staged") - F.col("delivered")).alias("pending"),
            (F.col("staged") == F.col("delivered")).alias("done"),
        )
    )


def final_outcome(receipts: DataFrame) -> DataFrame:
    """Per received record: state (delivered, failed or unknown), distinct
    attempts, the latest failure's error and the first ok time."""
    s = receipt_stats(receipts)
    return s.select(
        *RECORD,
        F.when(F.col("ok_receipts") > 0, F.lit("delivered"))
        .when(F.col("failed_receipts") > 0, F.lit("failed"))
        .otherwise(F.lit("unknown")).alias("state"),
        "attempts",
        "last_error",
        "first_ok_at",
    )


def error_code(error) -> F.Column:
    """``errors[0].code`` of a JSON error body, else 'other'."""
    parsed = parse_json(error)
    code = F.try_variant_get(parsed, "$.errors[0].code", "string")
    return F.when(json_kind(error) == F.lit("object"), F.coalesce(code, F.lit("other"))).otherwise(F.lit("other"))


def error_breakdown(receipts: DataFrame) -> DataFrame:
    """Failed attempts per run and destination error code; repeated rows once."""
    failed = receipts.where(F.col("ok") == F.lit(False)).distinct()
    return (
        failed.withColumn("code", error_code(F.col("error")))
        .groupBy("run_id", "code")
        .agg(
            F.count_distinct("profile_key", "attempt").alias("failures"),
            F.count_distinct("profile_key").alias("keys"),
        )
    )


def latest_delivered(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per profile: the latest delivered staging across runs (largest staged_at,
    then largest run_id), using each record's latest staging."""
    acked = receipts.where(F.col("ok")).select(*RECORD).distinct()
    delivered = latest_staging(outbox).join(acked, RECORD, "left_semi")
    return (
        delivered.groupBy("profile_key")
        .agg(F.max_by(F.struct("run_id", "payload", "staged_at"), F.struct("staged_at", "run_id")).alias("_d"))
        .select("profile_key", "_d.run_id", "_d.payload", "_d.staged_at")
    )


def run_history(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per staged profile: runs that staged it, runs that delivered it, and the
    last ok receipt time among those runs."""
    staged = outbox.select(*RECORD).distinct()
    ok = receipts.where(F.col("ok")).groupBy(*RECORD).agg(F.max("received_at").alias("_last_ok"))
    return (
        staged.join(ok, RECORD, "left")
        .groupBy("profile_key")
        .agg(
            F.count("*").alias("runs_staged"),
            F.count_if(F.col("_last_ok").isNotNull()).alias("runs_delivered"),
            F.max("_last_ok").alias("last_delivered_at"),
        )
    )


def retry_queue(outbox: DataFrame, receipts: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Staged records whose every receipt failed (at least one ok false, none
    ok true) and whose largest attempt is below ``max_attempts``."""
    s = receipt_stats(receipts).where(
        (F.col("ok_receipts") == 0) & (F.col("failed_receipts") > 0) & (F.col("max_attempt") < max_attempts)
    )
    return latest_staging(outbox).join(s, RECORD, "inner").select(
        *RECORD, F.col("max_attempt").cast("int").alias("attempts"), "payload"
    )


def stray_receipts(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Received records that their run never staged, with their receipt rows."""
    per_record = receipts.groupBy(*RECORD).agg(F.count("*").alias("receipts"))
    return per_record.join(outbox.select(*RECORD).distinct(), RECORD, "left_anti")


def payload_problems(outbox: DataFrame) -> DataFrame:
    """Staged rows whose payload is not sendable: 'unparsable', 'not_object', or
    'no_attributes' (an object without an object-valued custom_attributes)."""
    kind = json_kind(F.col("payload"))
    attrs = F.try_variant_get(F.try_parse_json(F.col("payload")), "$.custom_attributes", "variant")
    attrs_is_object = F.coalesce(F.schema_of_variant(attrs).startswith("OBJECT"), F.lit(False))
    problem = (
        F.when(kind == F.lit("unparsable"), F.lit("unparsable"))
        .when(kind != F.lit("object"), F.lit("not_object"))
        .when(~attrs_is_object, F.lit("no_attributes"))
    )
    return (
        outbox.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("run_id", "profile_key", "staged_at", "problem")
    )
