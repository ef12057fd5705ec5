"""The delivery outbox and receipt log, append-only Parquet tables.

Outbox layout under its root folder::

    data/run_id=<run>/stage_id=<stage>/part-*.parquet   staged records
    _commits/part-*.parquet                             one row per finished staging

A staging writes its records under a fresh ``stage_id`` and records the
commit only after the write has finished, so readers never see a half-staged
run. Staging a run again writes a new stage and commits it; readers take each
run's newest committed stage, which replaces the run's rows as a whole. Compaction
stages all runs anew under one commit. No file is ever rewritten or removed.

The receipt log is one append-only table of delivery attempts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmflow.sources.schemas import SYNC_OUTBOX, SYNC_RECEIPT


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


# Declared, since Spark would read the folder name of a run called 007 as a number.
STAGED = "profile_key string, payload string, staged_at timestamp_ntz, run_id string, stage_id string"
COMMITS = "run_id string, stage_id string, committed_at timestamp_ntz"


def _new_stage() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Outbox:
    """Staged profile records keyed by ``(run_id, profile_key)``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def stage(self, records: DataFrame, run_id: str) -> str:
        """Stage ``(profile_key, payload)`` rows under ``run_id``; returns the stage id.

        The rows become visible only when the commit row is written, after the
        data write has succeeded.
        """
        stage_id = _new_stage()
        (
            records.select(
                F.lit(run_id).alias("run_id"),
                "profile_key",
                "payload",
                F.localtimestamp().alias("staged_at"),
                F.lit(stage_id).alias("stage_id"),
            )
            .write.mode("append")
            .partitionBy("run_id", "stage_id")
            .parquet(self.data_path)
        )
        commit = self.spark.createDataFrame([(run_id, stage_id)], "run_id string, stage_id string")
        commit.withColumn("committed_at", F.localtimestamp()).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )
        return stage_id

    def rewrite(self, records: DataFrame) -> None:
        """Replace the records of all runs by ``(run_id, profile_key, payload, staged_at)``
        rows, in one commit. A run without a row left still counts as staged."""
        stage_id = _new_stage()
        records.select(*SYNC_OUTBOX.fieldNames(), F.lit(stage_id).alias("stage_id")).write.mode("append").partitionBy(
            "run_id", "stage_id"
        ).parquet(self.data_path)
        written = self.spark.read.schema(STAGED).parquet(self.data_path).where(F.col("stage_id") == stage_id)
        runs = self.commits().select("run_id").unionByName(written.select("run_id")).distinct()
        runs.select("run_id", F.lit(stage_id).alias("stage_id"), F.localtimestamp().alias("committed_at")).coalesce(1).write.mode(
            "append"
        ).parquet(self.commits_path)

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(self.commits_path)
        except Exception as exc:
            if _missing(exc):
                return self.spark.createDataFrame([], COMMITS)
            raise

    def current_stages(self) -> DataFrame:
        """(run_id, stage_id) of each run's newest committed staging."""
        return self.commits().groupBy("run_id").agg(F.max("stage_id").alias("stage_id"))

    def records(self, run_id: str | None = None) -> DataFrame:
        """Visible outbox rows (``run_id, profile_key, payload, staged_at``)."""
        try:
            data = self.spark.read.schema(STAGED).parquet(self.data_path)
        except Exception as exc:
            if _missing(exc):
                return self.spark.createDataFrame([], SYNC_OUTBOX)
            raise
        stages = self.current_stages()
        if run_id is not None:
            data = data.where(F.col("run_id") == F.lit(run_id))
            stages = stages.where(F.col("run_id") == F.lit(run_id))
        visible = data.join(stages, ["run_id", "stage_id"], "left_semi")
        return visible.select(*SYNC_OUTBOX.fieldNames())

    def is_staged(self, run_id: str) -> bool:
        return self.current_stages().where(F.col("run_id") == F.lit(run_id)).limit(1).count() > 0


class ReceiptLog:
    """Append-only delivery receipts (``run_id, profile_key, ok, error, attempt, received_at``)."""

    def __init__(self, spark: SparkSession, path: str, prior: DataFrame | None = None, further: StructType = StructType()):
        """``prior`` holds receipts kept elsewhere (e.g. a read-only history) that
        count as already received. ``further`` columns are kept with each receipt."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.prior = prior
        self.schema = StructType([*SYNC_RECEIPT, *further])

    def append(self, receipts: DataFrame) -> None:
        receipts.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            own = self.spark.read.parquet(self.path).select(*self.schema.fieldNames())
        except Exception as exc:
            if not _missing(exc):
                raise
            own = self.spark.createDataFrame([], self.schema)
        return own if self.prior is None else self.prior.select(*self.schema.fieldNames()).unionByName(own)
