"""Everything held about customers who ask for it, row by row and as one document each."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions import id_present, prefixed_key, to_json_keep_nulls
from crmflow.operators import identity
from crmflow.session import is_local_path, local_path

SECRET = ("password",)


def customer_keys(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id, profile_key)`` of the registered customers in ``ids(id)``: their own
    key and that of each guest id which is theirs now."""
    asked = ids.where(id_present("id")).select(F.col("id").alias("customer_id"), prefixed_key("uid", "id").alias("profile_key")).distinct()
    guests = identity.guest_alias_map(customers).withColumnRenamed("alias_key", "profile_key").join(asked, "profile_key")
    return asked.unionByName(guests.select("customer_id", prefixed_key("gid", "guest_id").alias("profile_key")))


def held_records(
    ids: DataFrame, customers: DataFrame, orders: DataFrame, details: DataFrame, outbox: DataFrame, receipts: DataFrame,
    secret: Collection[str] = SECRET,
) -> DataFrame:
    """``(customer_id, source, record)``: one row for each row about a customer in ``ids(id)``.

    ``record`` is the row as a JSON object with every column of its table but those in
    ``secret``. Superseded and repeated rows count. An order belongs to the customer it
    is resolved to, and its lines with it; staged profiles and receipts go by their key.
    """
    keys = customer_keys(ids, customers).checkpoint()

    def records(source: str, rows: DataFrame, columns: list[str]) -> DataFrame:
        record = F.struct(*(F.col(f"row.`{c}`").alias(c) for c in columns if c not in secret))
        return rows.select("customer_id", F.lit(source).alias("source"), to_json_keep_nulls(record).alias("record"))

    def keyed(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row"), *columns)

    owned = identity.with_profile_key(keyed(customers, "id", "guest_id")).join(keys, "profile_key")
    resolved = identity.resolve_orders(keyed(orders, "id", "customer_id", "guest_id"), identity.guest_alias_map(customers))
    placed = resolved.select("row", "id", "profile_key").join(keys, "profile_key")
    lines = keyed(details, "id").join(placed.select("id", "customer_id").distinct(), "id")
    return (
        records("shop_customer", owned, customers.columns)
        .unionByName(records("shop_order", placed, orders.columns))
        .unionByName(records("order_detail", lines, details.columns))
        .unionByName(records("sync_outbox", keyed(outbox, "profile_key").join(keys, "profile_key"), outbox.columns))
        .unionByName(records("sync_receipt", keyed(receipts, "profile_key").join(keys, "profile_key"), receipts.columns))
    )


def _write_files(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows sorted by customer to one file for each. A file gets its name when it is whole,
    so a task that is run again replaces it."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        who, out, files = None, None, 0

        def finish() -> None:
            if out is not None:
                out.close()
                os.replace(out.name, f"{folder}/customer_id={who}/part-00000.txt")

        for batch in batches:
            ids, lines = batch.column("customer_id").to_numpy(), batch.column("value")
            starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]]) if len(ids) else []
            for first, end in zip(starts[:-1], starts[1:]):
                if ids[first] != who:
                    finish()
                    who, files = int(ids[first]), files + 1
                    os.makedirs(f"{folder}/customer_id={who}", exist_ok=True)
                    out = open(f"{folder}/customer_id={who}/.{uuid.uuid4().hex}", "w", encoding="utf-8", newline="\n")
                out.writelines(f"{line}\n" for line in lines.slice(first, end - first).to_pylist())
        finish()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write


def write_documents(records: DataFrame, folder: str) -> None:
    """Write one JSON Lines file for each customer into the new folder
    ``<folder>/customer_id=<id>``, a line for each record. Rows are streamed to the
    file, so a customer with very many of them needs no more memory.

    On a mounted folder, tasks open the files themselves: Hadoop's local file system starts a
    process for each file's permissions, which takes far longer than writing it.
    """
    spark = records.sparkSession
    line = F.concat(F.lit('{"source":"'), "source", F.lit('","record":'), "record", F.lit("}"))
    # Opening files takes most of the time, so all partitions are kept, however small.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = records.select("customer_id", line.alias("value")).repartition(parts, "customer_id")
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    if not is_local_path(folder) or not (folder.startswith("file:") or default.startswith("file:")):
        rows.write.partitionBy("customer_id").text(folder)
        return
    path = os.path.abspath(local_path(folder))
    os.makedirs(path)
    written = rows.sortWithinPartitions("customer_id").mapInArrow(_write_files(path), "files bigint")
    written.write.format("noop").mode("overwrite").save()
    open(f"{path}/_SUCCESS", "x").close()
