"""The ids of stored orders in buckets, so that a load compares its own orders with them
without moving the stored ones."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.paths import path_exists


class OrderIndex:
    """A bucketed table of order ids at `path`, with a log of the loads it covers.

    Ids are added before their load is logged. After a stop they are added again, and an id
    held twice does no harm."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = "order_index_" + hashlib.md5(path.encode()).hexdigest()

    def covered(self) -> set[str] | None:
        """The loads whose orders it holds; None before the first were added."""
        if not path_exists(self.spark, f"{self.path}_covered"):
            return None
        return {r[0] for r in self.spark.read.schema("load_id string").parquet(f"{self.path}_covered").collect()}  # one per load

    def _open(self) -> DataFrame:
        """The table, named in this session's catalog. It keeps its first number of buckets."""
        if not self.spark.catalog.tableExists(self.table):
            if not path_exists(self.spark, f"{self.path}_buckets"):
                buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{self.path}_buckets")
            buckets = self.spark.read.schema("buckets int").parquet(f"{self.path}_buckets").agg(F.max("buckets")).first()[0]
            self.spark.sql(f"CREATE TABLE {self.table} (order_id BIGINT) USING parquet CLUSTERED BY (order_id) "
                           f"SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{self.path}'")
        return self.spark.table(self.table)

    def add(self, orders: DataFrame, loads: list[str]) -> None:
        self._open()
        orders.select("order_id").repartition("order_id").write.insertInto(self.table)
        self.spark.createDataFrame([(load,) for load in loads], "load_id string").coalesce(1).write.mode("append").parquet(f"{self.path}_covered")

    def not_held(self, orders: DataFrame) -> DataFrame:
        """The rows of `orders` whose id isn't held. Only they are shuffled."""
        return orders.join(self._open(), "order_id", "left_anti").select(*orders.columns)
