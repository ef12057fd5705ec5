"""A versioned table folder: every publish writes a new version, readers see the latest.

Publishing never deletes: a new version is written to its own folder, and
only after that write has committed is it recorded in the folder's catalog
(an append-only Parquet log). Readers pick the newest recorded version, so a
table is replaced as a whole and a half-written version is never visible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG = "_catalog"


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/{CATALOG}"

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                note: str | None = None) -> str:
        """Write ``df`` as the new version of table ``name``; returns its folder."""
        version = _new_version()
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(name, version, path, note)], "name string, version string, path string, note string"
        ).withColumn("published_at", F.localtimestamp())
        entry.coalesce(1).write.mode("append").parquet(self.catalog_path)
        return path

    def versions(self) -> DataFrame:
        """Every recorded version of every table."""
        return self.spark.read.parquet(self.catalog_path)

    def current_path(self, name: str) -> str | None:
        """Folder of the newest version of ``name``, or None if never published."""
        try:
            rows = (
                self.versions().where(F.col("name") == name)
                .agg(F.max_by("path", "version").alias("path"))
                .collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return rows[0]["path"] if rows else None

    def current_note(self, name: str) -> str | None:
        try:
            rows = (
                self.versions().where(F.col("name") == name)
                .agg(F.max_by("note", "version").alias("note"))
                .collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return rows[0]["note"] if rows else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has not been published under {self.root}")
        return self.spark.read.parquet(path)
