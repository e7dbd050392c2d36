"""The fact read as a whole: repeated rows become one, and loaded rows stay where they are."""

from ledgerlake.plans import pipeline
from ledgerlake.plans.warehouse import Warehouse, build_warehouse
from ledgerlake.sources import tables


def test_orders_are_the_distinct_rows_through_loads_and_replacements(spark, data_dir, run_dir):
    folder = str(data_dir / "sf0.001")
    wh = Warehouse(spark, f"{run_dir}/warehouse", seed=folder)
    seeded = wh.read("fact_order").distinct()

    def check(more_than):
        found, want = wh.orders(), wh.read("fact_order").distinct()
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty() and found.count() > more_than
        return found.count()

    held = check(0)
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run_dir}/silver")
    build_warehouse(wh, silver, "feed")
    check(held)
    wh.replace("fact_order", seeded.union(seeded))
    assert check(0) == held


def test_an_export_writes_the_fact_once_as_parquet(spark, data_dir, run_dir):
    wh = Warehouse(spark, f"{run_dir}/warehouse", seed=str(data_dir / "sf0.001"))
    fact = pipeline.gold_relations(wh, f"{run_dir}/export/parquet/fact_order")["fact_order"]
    assert all(f"{run_dir}/export/parquet/fact_order/" in file for file in fact.inputFiles()) and fact.count() > 0
    counts = {r["relation"]: r["rows"] for r in pipeline.export_warehouse(wh, f"{run_dir}/gold").collect()}
    assert counts["fact_order"] == fact.count() and len(counts) == 7
