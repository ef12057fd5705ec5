"""Schema-checked readers for the shop and sync tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from crmflow.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def _same_type(found: DataType, declared: DataType) -> bool:
    if isinstance(declared, StructType) and isinstance(found, StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(
            f.name in found_fields and _same_type(found_fields[f.name], f.dataType)
            for f in declared.fields
        )
    return found == declared


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared field is present with its type."""
    fields = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in fields:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if not _same_type(fields[field.name], field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name} is {fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, schema: StructType, name: str = "") -> DataFrame:
    """Read a Parquet table, enforce its declared schema and keep only those columns.

    The check uses only the file footers. Selecting the declared columns lets
    Catalyst prune everything else out of the scan.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name or path)
    return df.select(*[f.name for f in schema.fields])


@dataclass
class ShopTables:
    """The shop and sync tables of one folder, ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder.rstrip('/')}/{name}.parquet", SCHEMAS[name], name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("shop_customer")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_order")

    @cached_property
    def details(self) -> DataFrame:
        return self.table("order_detail")

    @cached_property
    def bridge(self) -> DataFrame:
        return self.table("project_to_category")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("category")

    @cached_property
    def promoters(self) -> DataFrame:
        return self.table("promoter")

    @cached_property
    def outbox(self) -> DataFrame:
        return self.table("sync_outbox")

    @cached_property
    def receipts(self) -> DataFrame:
        return self.table("sync_receipt")

    @cached_property
    def prebuilt(self) -> DataFrame:
        return self.table("prebuilt_profile")

    @cached_property
    def counter_customers(self) -> DataFrame:
        return self.table("counter_customer")
