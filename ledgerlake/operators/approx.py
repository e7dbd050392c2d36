"""Estimates for very large feeds: sketches, approximate quantiles and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.marts import with_sub_category


def approx_distinct_customers_monthly(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per order month by HyperLogLog++ (relative standard
    deviation `rsd`; the 5 % bound holds with wide margin), with exact row counts."""
    return silver.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.count(F.lit(1)).alias("rows"))


def approx_ticket_quantiles(gold: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order net revenue per sub-category from
    Greenwald-Khanna summaries: each is a value of the group whose rank is within
    1/accuracy of the group size of the exact rank."""
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    return (with_sub_category(gold, products).groupBy("sub_category")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("sub_category", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_products(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling at least `share` of all units. Units per product are summed with
    map-side partial aggregation, which is exact at no extra cost, so every heavy product
    is found and no light one appears."""
    per = silver.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = silver.select(F.sum("quantity")).scalar()
    return per.where(F.col("units") >= F.lit(share) * total)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with probability `fraction`, decided by a seeded hash
    of its key, so the sample does not depend on partitioning and repeats exactly."""
    scale = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale)) < round(fraction * scale))


def sampled_revenue_estimate(gold: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per channel: sampled rows and the Horvitz-Thompson estimate of net revenue
    (Σ sampled net / fraction), which is unbiased."""
    sample = bernoulli_sample(gold, fraction, seed, "order_id")
    return sample.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.sum("net_revenue").cast("double") / fraction).alias("est_net_revenue"))
