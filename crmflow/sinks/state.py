"""How far incremental jobs have come."""

from __future__ import annotations

from pyspark.sql import functions as F


class WatermarkLog:
    """Append-only log of the watermarks an incremental job has reached.

    A job records its new watermark only after the rows it covers are
    written, so a job that stops half-way starts again from the last recorded
    watermark and writes the same rows again rather than skipping them.
    """

    def __init__(self, spark, path: str, kind: str = "timestamp_ntz"):
        """``kind`` is the SQL type of the watermarks."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.kind = kind

    def record(self, name: str, watermark, rows_path: str | None = None) -> None:
        row = self.spark.createDataFrame(
            [(name, watermark, rows_path)], f"name string, watermark {self.kind}, rows_path string"
        ).withColumn("recorded_at", F.localtimestamp())
        row.coalesce(1).write.mode("append").parquet(self.path)

    def last(self, name: str):
        """The newest recorded watermark of ``name``, or None."""
        try:
            rows = (
                self.spark.read.parquet(self.path).where(F.col("name") == name)
                .agg(F.max_by("watermark", "recorded_at").alias("w")).collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return rows[0]["w"] if rows else None
