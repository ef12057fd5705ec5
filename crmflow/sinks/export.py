"""Bulk export of JSON Lines files with a bounded number of lines per file.

Every export is written to a new version folder under the export root; once
the write has committed, a pointer file names it as the current export, so a
reader of the root sees the previous export or the new one as a whole, never a
mix. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT = "_current"


class JsonLinesExport:
    """JSON Lines exports under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/{CURRENT}"

    def write(self, lines: DataFrame, max_lines: int, column: str = "line") -> DataFrame:
        """Write the ``column`` strings, one per line, in files of at most
        ``max_lines`` lines; make them the current export and return
        ``(file_name, lines)`` per file, names relative to the root."""
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        folder = f"v={version}"
        path = f"{self.root}/{folder}"
        (
            lines.select(F.col(column).alias("value"))
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", max_lines)
            .option("compression", "none")
            .text(path)
        )
        pointer = self.spark.createDataFrame([(folder,)], "folder string").withColumn(
            "published_at", F.localtimestamp()
        )
        pointer.coalesce(1).write.mode("append").parquet(self.pointer_path)
        return self.files(folder)

    def current_folder(self) -> str:
        row = self.spark.read.parquet(self.pointer_path).agg(
            F.max_by("folder", "published_at").alias("folder")
        ).collect()[0]
        return row["folder"]

    def files(self, folder: str | None = None) -> DataFrame:
        """``(file_name, lines)`` of each file of an export (the current one by default)."""
        folder = folder or self.current_folder()
        text = self.spark.read.text(f"{self.root}/{folder}")
        return text.groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count("*").alias("lines")).select(
            F.concat(F.lit(folder + "/"), F.col("name")).alias("file_name"), "lines"
        )

    def read(self) -> DataFrame:
        """The current export's lines as a ``value`` column."""
        return self.spark.read.text(f"{self.root}/{self.current_folder()}")
