"""Exact running sums over a global order without a single-task window.

A window with no partition key moves every row into one task. Here Spark first deals the
rows into ranges of the order and stores them; each range is summed on its own, and the
totals of the ranges before it (one row per range) are added. The result is exact, and
the number of ranges follows the session's shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.layers import staged


def with_running_sums(df: DataFrame, order: list[Column], weights: dict[str, Column]) -> DataFrame:
    """Add a column for each of `weights`: its sum over all rows up to and including this
    one in `order`, which must tell any two rows apart."""
    rows = staged(df.select("*", *[w.alias(f"_of_{name}") for name, w in weights.items()])
                  .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("_range").agg(*[F.sum(f"_of_{name}").alias(f"_in_{name}") for name in weights])
              .select("_range", *[F.coalesce(F.sum(f"_in_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                                  for name in weights]))
    here = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, "_range").select(
        *df.columns, *[(F.col(f"_before_{name}") + F.sum(f"_of_{name}").over(here)).alias(name) for name in weights])
