"""A stored sales summary that follows the warehouse load by load.

Each load and each replacement of the fact adds a small table of sums per group and
customer: orders that came count up, orders that went count down. Reading adds these
tables up, so the summary is current without a scan of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.money import TOTAL
from ledgerlake.plans.warehouse import LOAD_COLUMN, Warehouse
from ledgerlake.sources.paths import path_exists

GROUP = ["year", "month", "region", "sub_category", "sales_channel"]
# Ids whose member was missing when the orders were summed; it may be added later.
UNKNOWN = ["unknown_day", "unknown_customer", "unknown_product"]
SUMS = {"orders": "bigint", "items": "bigint", "gross_revenue": TOTAL, "net_revenue": TOTAL, "gross_profit": TOTAL}
PART_SCHEMA = ("year int, month int, region string, sub_category string, sales_channel string, customer_id string, "
               "unknown_day bigint, unknown_customer string, unknown_product string, orders bigint, items bigint, "
               "gross_revenue decimal(22,2), net_revenue decimal(22,2), gross_profit decimal(22,2), source string")
START = "start"


class SalesSummary:
    """Sales per month, region, sub-category and channel, kept below `path`.

    Attributes are those of the members when the orders came: after a change to stored customers
    or products, start a new summary."""

    def __init__(self, wh: Warehouse, path: str):
        self.wh, self.spark, self.path = wh, wh.spark, path

    def _parts(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], PART_SCHEMA)
        return self.spark.read.schema(PART_SCHEMA).parquet(self.path)

    def _placed(self, rows: DataFrame, day: str, customer: str, product: str) -> DataFrame:
        """Look up the groups of rows by their ids; ids without a member are kept."""
        days, customers, products = (self.wh.read(n) for n in ("dim_time", "dim_customer", "dim_product"))
        return (rows.join(days.select(F.col("time_id").alias(day), F.col("year").alias("found_year"), F.col("month").alias("found_month")), day, "left")
                .join(customers.select(F.col("customer_id").alias(customer), F.col("region").alias("found_region"), F.lit(True).alias("customer_found")), customer, "left")
                .join(products.select(F.col("product_id").alias(product), F.col("sub_category").alias("found_sub_category"), F.lit(True).alias("product_found")), product, "left"))

    def _write(self, orders: DataFrame, source: str) -> None:
        """Sum (fact row, sign) pairs into the table of one source, replacing it."""
        placed = self._placed(orders.withColumnRenamed("customer_id", "customer"), "time_id", "customer", "product_id")
        signed = {"orders": F.col("sign"), "items": F.col("sign") * F.col("quantity")} | {c: F.col("sign") * F.col(c) for c in list(SUMS)[2:]}
        unknown = [F.when(F.col("found_year").isNull(), F.col("time_id")).alias("unknown_day"),
                   F.when(F.col("customer_found").isNull(), F.col("customer")).alias("unknown_customer"),
                   F.when(F.col("product_found").isNull(), F.col("product_id")).alias("unknown_product")]
        keys = [F.col("found_year").alias("year"), F.col("found_month").alias("month"), F.col("found_region").alias("region"),
                F.col("found_sub_category").alias("sub_category"), "sales_channel", F.col("customer").alias("customer_id"), *unknown]
        sums = placed.groupBy(*keys).agg(*[F.sum(value).cast(SUMS[c]).alias(c) for c, value in signed.items()]).withColumn("source", F.lit(source))
        if not sums.isEmpty():
            sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(self.path)

    def start(self) -> None:
        """Sum up the fact as it stands, unless that was done before."""
        if not path_exists(self.spark, f"{self.path}-sources"):
            self._write(self.wh.orders().withColumn("sign", F.lit(1)), START)
            self._record([START, *self.wh.fact_sources()])

    def _record(self, sources: list[str]) -> None:
        self.spark.createDataFrame([(s,) for s in sources], "source string").coalesce(1).write.mode("append").parquet(f"{self.path}-sources")

    def update(self) -> None:
        """Add what loads and corrections did since; without any, nothing is written."""
        known = {r[0] for r in self.spark.read.schema("source string").parquet(f"{self.path}-sources").collect()}  # one per load
        for source, rows in self.wh.fact_sources().items():
            if source not in known:
                self._write(rows(), source)
                self._record([source])

    def read(self) -> DataFrame:
        """The summary: one row per group that has orders."""
        parts = self._parts()
        is_unknown = F.coalesce(F.col("unknown_day").cast("string"), "unknown_customer", "unknown_product").isNotNull()
        late = self._placed(parts.where(is_unknown), "unknown_day", "unknown_customer", "unknown_product")
        found: dict[str, Column] = {c: F.coalesce(c, f"found_{c}").alias(c) for c in GROUP[:4]}
        columns = ["customer_id", *SUMS]
        every = parts.where(~is_unknown).select(*GROUP, *columns).unionByName(late.select(*found.values(), "sales_channel", *columns))
        by_customer = every.groupBy(*GROUP, "customer_id").agg(*[F.sum(c).alias(c) for c in SUMS]).where("orders > 0")
        return by_customer.groupBy(*GROUP).agg(
            F.sum("orders").cast("bigint").alias("orders"), F.count(F.lit(1)).alias("customers"),
            *[F.sum(c).cast(kind).alias(c) for c, kind in list(SUMS.items())[1:]])
