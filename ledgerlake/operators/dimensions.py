"""Dimension loads: new members only, stored members never change.

Natural-key dimensions (customers, products) take a new member's attributes from its
earliest base row. Surrogate-key dimensions (representatives, dates) number new
members after the stored maximum, in natural-key order, so ids are stable and
reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.versions import first_per_key


def earliest_members(base: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per key with the attributes of its earliest (order_date, order_id) row."""
    picked = first_per_key(
        base.select(key, "order_date", "order_id", *attributes), [key],
        [F.col("order_date").asc(), F.col("order_id").asc()],
    )
    return picked.select(key, *attributes)


def customer_columns() -> list[Column]:
    """Customer dimension columns from a base row, purchase dates cut to their day."""
    return [F.col("customer_id"), F.col("customer_name"), F.col("customer_segment"),
            F.col("customer_type"), F.col("region"),
            F.to_date("first_purchase_date").alias("first_purchase_date"),
            F.to_date("last_purchase_date").alias("last_purchase_date"),
            F.col("churn_flag")]


def customer_members(base: DataFrame) -> DataFrame:
    """Customer candidates from the base, one per customer."""
    return earliest_members(base, "customer_id", schemas.CUSTOMER_ATTRIBUTES).select(*customer_columns())


def product_members(base: DataFrame) -> DataFrame:
    return earliest_members(base, "product_id", schemas.PRODUCT_ATTRIBUTES)


def dim_customer_load(base: DataFrame, stored: DataFrame) -> DataFrame:
    """Customers of the base not yet stored ('NAN', the anonymous member, included)."""
    return customer_members(base).join(stored.select("customer_id"), "customer_id", "left_anti")


def dim_product_load(base: DataFrame, stored: DataFrame) -> DataFrame:
    """Products of the base not yet stored; a stored product keeps its attributes even
    if the feed now sends another sub-category."""
    return product_members(base).join(stored.select("product_id"), "product_id", "left_anti")


def assign_surrogate_keys(new: DataFrame, stored: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """Number new members after the stored maximum id, in natural-key order (1, 2, ...).

    The numbering is one global window; it serves dimensions whose new members per
    load are few (representatives, calendar days), never the fact."""
    start = stored.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    w = Window.orderBy(F.col(natural_key).asc())
    return new.withColumn(id_col, start + F.row_number().over(w).cast("bigint"))


def dim_representative_load(base: DataFrame, stored: DataFrame) -> DataFrame:
    """Representative names of the base not stored, compared exactly (case and spaces
    matter); NULL names never become members."""
    names = base.select("sales_rep").where(F.col("sales_rep").isNotNull()).distinct()
    new = names.join(stored.select("sales_rep").where(F.col("sales_rep").isNotNull()), "sales_rep", "left_anti")
    return assign_surrogate_keys(new, stored, "sales_rep", "rep_id").select("rep_id", "sales_rep")


def calendar_parts(day: Column) -> dict[str, Column]:
    return {
        "day": F.dayofmonth(day).cast("int"),
        "month": F.month(day).cast("int"),
        "year": F.year(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
    }


def dim_time_load(base: DataFrame, stored: DataFrame) -> DataFrame:
    """Days of the base order dates not yet stored, with calendar parts and ids that
    continue the stored sequence in date order."""
    days = base.select(F.to_date("order_date").alias("date")).distinct()
    new = days.join(stored.select("date"), "date", "left_anti")
    keyed = assign_surrogate_keys(new, stored, "date", "time_id")
    return keyed.select("time_id", "date", *[v.alias(k) for k, v in calendar_parts(F.col("date")).items()])
