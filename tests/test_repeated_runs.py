"""The whole flow run again and again, as deliveries arrive and loads stop."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans import pipeline
from ledgerlake.plans.warehouse import LoadRejected, Warehouse, build_warehouse


def feed(spark, *orders):
    """Made-up order rows: (file, order id, representative)."""
    rows = []
    for file, order, rep in orders:
        row = dict.fromkeys(schemas.RAW_COLUMNS, "x") | {
            "source_file": file, "landed_at": datetime.datetime(2025, 1, int(file[1:])), "order_id": str(order),
            "order_date": "2025-01-01", "first_purchase_date": None, "last_purchase_date": None, "churn_flag": "0",
            "customer_id": f"C{order}", "product_id": "P1", "sales_rep": rep, "quantity": "2", "unit_price": "10.00",
            "discount_pct": "0.1", "operating_expenses": "1.00", "cash_balance": "1.00", "debt_balance": "1.00", "monthly_burn": "1.00"}
        rows.append(tuple(row[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def test_new_files_are_loaded_by_later_runs(spark, run_dir):
    none = spark.createDataFrame([], "file_name string, landed_at timestamp_ntz, row_count long")
    first, both = feed(spark, ("f1", 1, "Ana")), feed(spark, ("f1", 1, "Ana"), ("f2", 2, "Bo"))
    orders = lambda data: pipeline.run_pipeline(spark, data, none, run_dir).first().qtd_pedidos
    assert [orders(first), orders(both), orders(both)] == [1, 2, 2]
    fact = Warehouse(spark, f"{run_dir}/warehouse").read("fact_order")
    assert sorted(r.order_id for r in fact.collect()) == [1, 2]


@pytest.mark.parametrize("stop_after", range(6))
def test_no_load_builds_on_an_unfinished_one(spark, run_dir, stop_after):
    silver = lambda name, *orders: pipeline.clean_to_silver(spark, feed(spark, *orders), f"{run_dir}/{name}")
    a, b = silver("a", ("f1", 1, "Ana"), ("f1", 2, "Zoe")), silver("b", ("f2", 3, "Bo"))
    wh = Warehouse(spark, f"{run_dir}/wh")
    with pytest.raises(InterruptedError):
        build_warehouse(wh, a, "a", stop_after=stop_after)
    with pytest.raises(LoadRejected):
        build_warehouse(wh, b, "b")
    build_warehouse(wh, a, "a")
    build_warehouse(wh, b, "b")
    assert {r.sales_rep: r.rep_id for r in wh.read("dim_representative").collect()} == {"Ana": 1, "Zoe": 2, "Bo": 3}
    assert sorted(r.rep_id for r in wh.read("fact_order").collect()) == [1, 2, 3]


def test_relations_can_be_queried_by_name(spark, run_dir):
    silver = pipeline.clean_to_silver(spark, feed(spark, ("f1", 1, "Ana"), ("f1", 2, "Bo")), f"{run_dir}/silver")
    wh = Warehouse(spark, f"{run_dir}/wh")
    build_warehouse(wh, silver, "a")
    assert len(pipeline.register_views(spark, wh, silver)) == 8
    rows = spark.sql(pipeline.RECURRENCE_REVENUE_SQL).collect()
    assert [(r.customers, r.orders, float(r.net_revenue), r.revenue_share, r.base_orders) for r in rows] == [(2, 2, 36.0, 1.0, 2)]


def test_an_order_dropped_by_one_run_is_loaded_by_the_next(spark, run_dir, monkeypatch):
    none = spark.createDataFrame([], "file_name string, landed_at timestamp_ntz, row_count long")
    wh = Warehouse(spark, f"{run_dir}/wh")
    run = lambda data: [r.order_id for r in pipeline._land_and_load(wh, data, none, run_dir).collect()]
    first = feed(spark, ("f1", 1, "Ana"), ("f1", 5, None))
    both = first.unionByName(feed(spark, ("f2", 5, "Bo")).withColumn("order_date", F.lit("2024-12-01")))  # an earlier version
    assert run(first) == [1]
    monkeypatch.setattr(Warehouse, "record_loads", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(both)
    monkeypatch.undo()
    assert (run(both), run(both)) == ([5], [])
