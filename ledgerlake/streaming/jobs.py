"""Streaming jobs over a table folder: the feed's deliveries are replayed in landing
order into a landing folder below a fresh run folder, in three arrival waves, and the
streaming query is restarted from its checkpoint after each wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_run_dir
from ledgerlake.sources import tables
from ledgerlake.streaming import deliveries


def streaming_ingest_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.streaming_ingest(spark, tables.sales_feed(spark, folder), tables.landed_files(spark, folder),
                                       new_run_dir(spark, "stream-ingest"))


def streaming_clean_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.streaming_clean_silver(spark, tables.sales_feed(spark, folder), new_run_dir(spark, "stream-clean"))


def streaming_latest_order_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.streaming_latest_order_state(spark, tables.sales_feed(spark, folder),
                                                   new_run_dir(spark, "stream-latest"))


def streaming_running_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.streaming_running_kpis(spark, tables.sales_feed(spark, folder), new_run_dir(spark, "stream-kpis"))


def streaming_daily_revenue_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.streaming_daily_revenue_watermark(spark, tables.sales_feed(spark, folder),
                                                        new_run_dir(spark, "stream-watermark"))
