"""Cleaned rows stored in buckets by order: later steps group them by order where they lie."""

from pyspark.sql import functions as F

from ledgerlake.operators.versions import latest_order_versions
from ledgerlake.plans import pipeline
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources import tables
from ledgerlake.sources.layers import bucketed


def test_newest_versions_of_stored_silver_move_no_rows(spark, data_dir, run_dir):
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, str(data_dir / "sf0.001")), f"{run_dir}/silver")
    newest = latest_order_versions(silver)
    assert "Exchange" not in newest._jdf.queryExecution().executedPlan().toString()
    assert newest.count() == silver.select("order_id").distinct().count() > 0


def test_a_bucketed_table_is_replaced_and_its_name_forgotten(spark, run_dir):
    for n in (10, 3):
        rows = spark.range(n).select(F.col("id").alias("order_id"))
        with bucketed(rows.repartition(2, "order_id"), f"{run_dir}/rows", "order_id", 2) as stored:
            pass
        assert stored.count() == spark.read.parquet(f"{run_dir}/rows").count() == n
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_loading_from_cleaned_deliveries_gives_the_same_facts(spark, data_dir, run_dir):
    folder = str(data_dir / "sf0.001")
    feed = tables.sales_feed(spark, folder)
    cleaned = pipeline.cleaned_deliveries(feed, f"{run_dir}/cleaned")
    facts = [pipeline.load_batches_in_order(Warehouse(spark, f"{run_dir}/{name}", seed=folder), feed, cleaned=given)
             for name, given in (("plain", None), ("given", cleaned))]
    assert facts[0].count() > 0 and facts[0].exceptAll(facts[1]).isEmpty() and facts[1].exceptAll(facts[0]).isEmpty()
