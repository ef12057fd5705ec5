"""Customer rows packed into JSON array documents of bounded size, and back.

A batch is the set of rows whose ``seq`` falls into one window of
``batch_size`` consecutive values, so no batch can hold more than
``batch_size`` rows however the data grows, and packing is a grouped
aggregate keyed by the batch number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crmflow.functions.expressions import JSON_OPTIONS


def pack_batches(rows: DataFrame, schema: StructType, order: str = "seq", batch_size: int = 10000) -> DataFrame:
    """``(batch_id, row_count, json)``: one JSON array per batch of
    ``floor(order / batch_size)``, objects in ascending ``order`` with every
    column of ``schema`` by name, NULLs as null and timestamps as ISO-8601 text
    with microseconds."""
    if order not in schema.fieldNames():
        raise ValueError(f"{order} is not a column of the schema")
    cols = [order] + [c for c in schema.fieldNames() if c != order]
    record = F.struct(*[F.col(c) for c in cols])
    packed = (
        rows.withColumn("batch_id", F.floor(F.col(order) / F.lit(batch_size)).cast("bigint"))
        .groupBy("batch_id")
        .agg(F.count("*").alias("row_count"), F.array_sort(F.collect_list(record)).alias("_rows"))
    )
    # Re-order the fields to the declared order inside each object.
    ordered = F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in schema.fieldNames()]))
    return packed.select("batch_id", "row_count", F.to_json(ordered, JSON_OPTIONS).alias("json"))


def unpack_batches(docs: DataFrame, schema: StructType, column: str = "json") -> DataFrame:
    """Typed rows from JSON array documents, the inverse of ``pack_batches``."""
    parsed = F.from_json(F.col(column), ArrayType(schema), JSON_OPTIONS)
    return docs.select(F.explode(parsed).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in schema.fieldNames()])
