"""Newest version of each order: the staging base every warehouse load reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each key group under a total order.

    Expressed as row_number() = 1, which Spark plans as a WindowGroupLimit: every
    map task keeps only its best row per key before the shuffle, so a key holding a
    large share of the rows still sends one row per task."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1)
            .drop("_pick"))


def version_order() -> list[Column]:
    """Newest order_date first; ties by product_id, then the other columns in table
    order, ascending with NULLs last (strings compare by code point)."""
    rest = [c for c in schemas.FEED_COLUMNS if c not in ("order_id", "order_date", "product_id")]
    return ([F.col("order_date").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in rest])


def latest_order_versions(silver: DataFrame) -> DataFrame:
    """Exactly one row per order_id: its latest version, chosen independently of row
    order and partitioning. A multi-line order keeps one line."""
    return first_per_key(silver, ["order_id"], version_order())
