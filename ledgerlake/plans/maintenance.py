"""Upkeep of a stored warehouse: corrected orders, current customers, repaired keys.

Regular loads never change what is stored. These jobs do: each computes a relation's new
content and then puts it in place of the old, so a stop leaves the old one in force, and
running a job again changes nothing more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import money
from ledgerlake.functions.text import MISSING_ID, MISSING_LABEL, strip
from ledgerlake.operators import dimensions, facts, versions
from ledgerlake.plans.warehouse import Warehouse, plan_load
from ledgerlake.sources import layers
from ledgerlake.sources.paths import path_exists

UNKNOWN_KEYS = "fact_order_unknown_keys"


def apply_order_corrections(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Replace stored orders by their version in `silver` where that is dated later.

    Dimension members that the corrected orders need are appended first. Orders not yet
    stored are left to the regular load. A stored order without a known day counts as
    older than any other. Only the slices of the fact that hold corrected orders are written.
    Returns the distinct rows of the whole fact."""
    wh.require_finished_loads()
    base = versions.latest_order_versions(silver).persist()
    try:
        load_id = f"corrections-{uuid.uuid4().hex}"
        members = plan_load(wh, base, load_id).new_rows
        for name in schemas.DIMENSIONS:
            wh.write_load(name, members[name], load_id)
        days = wh.read("dim_time").select("time_id", F.col("date").alias("stored_day"))
        new = facts.fact_order_build(base, wh.read("dim_product"), wh.read("dim_representative"), wh.read("dim_time"))
        new = new.join(base.select("order_id", F.to_date("order_date").alias("new_day")), "order_id")
        stored = wh.read("fact_order").select("order_id", "time_id").join(days, "time_id", "left").drop("time_id")
        later = new.join(stored, "order_id").where("stored_day is null or new_day > stored_day").select(*schemas.FACT_COLUMNS).distinct()
        wh.revise("fact_order", layers.staged(later, "corrections"))
        wh.record_loads(wh.spark.createDataFrame([(load_id, 0)], "load_id string, fact_rows bigint"))
        return wh.orders()
    finally:
        base.unpersist()


def refresh_customers(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Bring every customer's attributes up to their newest order in `silver`.

    New customers are added. An attribute that the newest order leaves unknown keeps its
    value, and so does the anonymous member. Returns the whole dimension."""
    wh.require_finished_loads()
    base = versions.latest_order_versions(silver).persist()
    try:
        stored = wh.read("dim_customer")
        held = stored.unionByName(dimensions.dim_customer_load(base, stored))
        named = base.where(F.col("customer_id") != MISSING_ID) \
            .select("customer_id", "order_date", "order_id", *schemas.CUSTOMER_ATTRIBUTES)
        newest = versions.first_per_key(named, ["customer_id"], [F.col("order_date").desc(), F.col("order_id").desc()]) \
            .select(*dimensions.customer_columns()).replace(MISSING_LABEL, None, ["region"])
        newest = newest.select("customer_id", F.struct(*schemas.CUSTOMER_ATTRIBUTES).alias("new"))
        wh.replace("dim_customer", held.join(newest, "customer_id", "left").select(
            "customer_id", *[F.coalesce(f"new.{c}", c).alias(c) for c in schemas.CUSTOMER_ATTRIBUTES]))
        return wh.read("dim_customer")
    finally:
        base.unpersist()


def reclassify_products(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Bring products up to their newest order in `silver`, and restate cost, profit and income of
    the orders whose product changed sub-category. Revenue never changes.

    An attribute that the newest order leaves unknown keeps its value. The fact is put in place
    before the products, so after a stop the next run restates the same orders. Returns the fact."""
    wh.require_finished_loads()
    base = versions.latest_order_versions(silver).where(F.col("product_id") != MISSING_ID)
    newest = versions.first_per_key(base.select("product_id", "order_date", "order_id", *schemas.PRODUCT_ATTRIBUTES), ["product_id"],
                                    [F.col("order_date").desc(), F.col("order_id").desc()]) \
        .replace(MISSING_LABEL, None, ["category", "sub_category"]).select("product_id", F.struct(*schemas.PRODUCT_ATTRIBUTES).alias("new"))
    products = layers.staged(wh.read("dim_product").join(newest, "product_id", "left").select(
        "product_id", F.col("sub_category").alias("held"), *[F.coalesce(f"new.{c}", c).alias(c) for c in schemas.PRODUCT_ATTRIBUTES]), "products")
    moved = products.where(~F.col("held").eqNullSafe(F.col("sub_category"))).select(F.col("product_id").alias("moved"), F.col("sub_category").alias("now"))
    fact = wh.orders().join(moved, F.col("product_id") == F.col("moved"), "left")
    cost = money.round_money(money.cost_of_goods_sold(F.col("net_revenue"), F.col("now")))
    profit = (F.col("net_revenue") - cost).cast(money.MONEY)
    restated = {"cost_of_goods_sold": cost, "gross_profit": profit, "net_income": (profit - F.col("operating_expenses")).cast(money.MONEY)}
    wh.replace("fact_order", fact.select(*[F.when(F.col("moved").isNotNull(), restated[c]).otherwise(F.col(c)).alias(c) if c in restated else c
                                           for c in schemas.FACT_COLUMNS]))
    wh.replace("dim_product", products)
    return wh.read("fact_order")


def repair_warehouse(wh: Warehouse) -> DataFrame:
    """Make the declared keys hold: one row per order, one member per representative, and
    no fact that points at a missing member.

    Representatives whose names differ only in case or outer spaces become the one with
    the smallest id, and their orders follow. Facts with an unknown key move to the table
    `fact_order_unknown_keys`. Returns the repaired fact."""
    wh.require_finished_loads()
    reps = wh.read("dim_representative")
    person = Window.partitionBy(F.upper(strip("sales_rep")))
    reps = reps.withColumn("kept_id", F.when(F.col("sales_rep").isNull(), F.col("rep_id")).otherwise(F.min("rep_id").over(person)))
    judged = wh.orders().join(reps.select("rep_id", "kept_id"), "rep_id", "left")
    unknown = F.col("rep_id").isNotNull() & F.col("kept_id").isNull()
    for name in ("dim_customer", "dim_product", "dim_time"):
        key = schemas.PRIMARY_KEYS[name]
        members = wh.read(name).select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        judged = judged.join(members, key, "left")
        unknown = unknown | (F.col(key).isNotNull() & F.col(f"known_{key}").isNull())
    judged = judged.withColumn("unknown", unknown).persist()
    try:
        path = wh.path(UNKNOWN_KEYS)
        aside = judged.where("unknown").select(*schemas.FACT_COLUMNS)
        if path_exists(wh.spark, path):  # an earlier repair may have stopped after this step
            aside = aside.join(wh.spark.read.schema(schemas.FACT_ORDER).parquet(path).select("order_id"), "order_id", "left_anti")
        aside.select(*schemas.FACT_COLUMNS).write.mode("append").parquet(path)
        wh.replace("fact_order", judged.where("not unknown").withColumn("rep_id", F.col("kept_id")))
        wh.replace("dim_representative", reps.where("rep_id = kept_id"))
        return wh.read("fact_order")
    finally:
        judged.unpersist()
