"""Deliveries that arrive over several runs: what is added, what is read back later, what a stop leaves."""

import datetime as dt

import pytest

from ledgerlake import schemas
from ledgerlake.plans import pipeline
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.tables import landed_files, sales_feed


def delivery(spark, file, hour, *orders):
    """Made-up order rows: (order id, date, representative, quantity)."""
    rows = []
    for order, date, rep, quantity in orders:
        row = dict.fromkeys(schemas.RAW_COLUMNS, "x") | dict.fromkeys(schemas.AMOUNT_COLUMNS, "1.00") | {
            "source_file": file, "landed_at": dt.datetime(2025, 1, 1, hour), "order_id": str(order), "order_date": date, "sales_rep": rep,
            "quantity": str(quantity), "discount_pct": "0", "unit_price": "10", "customer_id": f"C{order}", "product_id": "P1"}
        rows.append(tuple(row[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def report(df):
    return [(r.source_file, r.feed_rows, r.silver_added, r.orders_added, r.fact_orders, float(r.net_revenue))
            for r in df.orderBy("landed_at", "source_file").collect()]


@pytest.fixture
def first(spark):
    return delivery(spark, "a", 1, (1, "2025-01-01", "Ana", 1), (1, "2025-01-01", "Ana", 1), (5, "2025-01-03", None, 2)) \
        .unionByName(delivery(spark, "b", 2, (1, "2025-01-01", "Ana", 1), (2, "2025-02-01", "Bo", 3), (9, "no date", "Bo", 1)))


@pytest.fixture
def second(spark):
    # Order 5 now has a representative, in a version dated earlier; file a is sent again.
    return delivery(spark, "a", 7, (8, "2025-01-01", "Ana", 1)).unionByName(
        delivery(spark, "c", 5, (5, "2025-01-02", "Ana", 2), (2, "2025-03-01", "Bo", 4), (1, "2025-01-01", "Ana", 1)))


def test_gold_fact_is_put_together_once(spark, data_dir, run_dir, capsys):
    wh = Warehouse(spark, f"{run_dir}/wh", seed=str(data_dir / "sf0.001"))
    fact = pipeline.gold_relations(wh)["fact_order"]
    fact.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows_of(fact) == rows_of(wh.read("fact_order").distinct())
