"""Data-quality checks over the raw extracts.

Each check is a scan plus one aggregate or anti join; rows are reduced on
their keys before any join, and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crmflow.functions import email_norm, id_present, json_kind
from crmflow.options import KNOWN_STATUSES

TAG_COLUMNS = ["project_slug_string", "category_slug_string", "promoter_username_string"]


def flag_customer_rows(customers: DataFrame) -> DataFrame:
    """Customer rows plus ``problem``: 'no_key' without any present id, else
    'bad_tpps' when tpps is set but is neither a JSON object nor JSON null."""
    kind = json_kind("tpps")
    return customers.withColumn(
        "problem",
        F.when(~id_present("id") & ~id_present("guest_id"), F.lit("no_key"))
        .when(F.col("tpps").isNotNull() & ~kind.isin("object", "null"), F.lit("bad_tpps")),
    )


def invalid_tpps_rows(customers: DataFrame) -> DataFrame:
    """Rows whose tpps is set but not a JSON object: 'unparsable' or 'not_object'."""
    kind = json_kind("tpps")
    return (
        customers.where(F.col("tpps").isNotNull())
        .select("seq", "tpps", kind.alias("_kind"))
        .where(F.col("_kind") != F.lit("object"))
        .select(
            "seq",
            "tpps",
            F.when(F.col("_kind") == F.lit("unparsable"), F.lit("unparsable"))
            .otherwise(F.lit("not_object")).alias("problem"),
        )
    )


def field_quality(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, '' values, blank strings and distinct values.

    The table is unpivoted to ``(column_name, value)`` so that all distinct
    counts share one aggregate keyed on (column, value), instead of one
    expansion of the table per column.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    long_form = df.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(c in string_cols).alias("is_string"),
                    F.col(c).cast("string").alias("value"),
                )
                for c in df.columns
            ])
        ).alias("cell")
    ).select("cell.*")
    blank = F.regexp_replace(F.col("value"), r"(?U)\s", "") == F.lit("")
    return long_form.groupBy("column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("is_string") & (F.col("value") == F.lit(""))).alias("empties"),
        F.count_if(F.col("is_string") & F.col("value").isNotNull() & blank).alias("blank"),
        F.count_distinct("value").alias("distinct_values"),
    )


def orphan_order_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order_detail id missing from the orders: its lines and distinct projects."""
    per_id = details.groupBy("id").agg(
        F.count("*").alias("lines"), F.count_distinct("project_id").alias("projects")
    )
    return per_id.join(orders.select("id"), "id", "left_anti")


def project_slug_conflicts(details: DataFrame) -> DataFrame:
    """Projects sold under two or more exact slug spellings, one row per spelling."""
    pairs = (
        details.where(F.col("project_id").isNotNull() & F.col("project_slug").isNotNull())
        .groupBy("project_id", F.col("project_slug").alias("slug"))
        .agg(F.count("*").alias("lines"))
    )
    conflicted = pairs.groupBy("project_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2)
    return pairs.join(conflicted.select("project_id"), "project_id", "left_semi")


def category_mapping_gaps(details: DataFrame, bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """Sold projects without a bridge row, and bridge rows naming no category."""
    sold = details.where(F.col("project_id").isNotNull()).select("project_id").distinct()
    unmapped = sold.join(bridge.select("project_id"), "project_id", "left_anti").select(
        F.lit("unmapped_project").alias("kind"),
        F.col("project_id").alias("ref_id"),
        F.lit(None).cast("bigint").alias("category_id"),
    )
    links = bridge.select("project_id", "category_id").distinct()
    unknown = links.join(
        categories.select(F.col("id").alias("category_id")), "category_id", "left_anti"
    ).select(F.lit("unknown_category").alias("kind"), F.col("project_id").alias("ref_id"), "category_id")
    return unmapped.unionByName(unknown)


def promoter_name_collisions(promoters: DataFrame) -> DataFrame:
    """Lower-cased usernames held by two or more promoter ids."""
    return (
        promoters.where(F.col("username").isNotNull())
        .groupBy(F.lower("username").alias("name"))
        .agg(F.count_distinct("id").alias("n"), F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.col("n") >= 2)
    )


def unknown_status_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders per status outside the shop's list, NULL as one group."""
    known = F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))
    return orders.where(~known).groupBy("status").agg(F.count_distinct("id").alias("orders"))


def profile_problems(max_length: int) -> Column:
    """Why the destination would refuse a finished profile, as an array of ``(field,
    problem, length)``: 'too_long' for a tag string of more than ``max_length``
    characters, 'invalid_email' for an email without a normal form."""
    def problem(field: str, name: str, found: Column) -> Column:
        return F.when(found, F.struct(
            F.lit(field).alias("field"), F.lit(name).alias("problem"), F.char_length(field).cast("bigint").alias("length")))

    too_long = [problem(c, "too_long", F.char_length(c) > max_length) for c in TAG_COLUMNS]
    return F.array_compact(F.array(*too_long, problem("email", "invalid_email", (F.col("email") != "") & email_norm("email").isNull())))


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Order ids extracted more than once, and whether all copies are equal."""
    row = F.struct(*[F.col(c) for c in orders.columns])
    return (
        orders.groupBy("id")
        .agg(F.count("*").alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") >= 2)
        .select("id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )
