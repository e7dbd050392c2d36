"""Marts, checks and exports with values worked out by hand. All orders are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlake import schemas
from ledgerlake.operators import cleaning, marts, profiles, quality
from ledgerlake.sources import layers

FACTS = [
    # order_id, customer_id, product_id, quantity, price, discount, gross, net, profit
    (1, "C1", "P1", 2, "50.00", "0.10", "100.00", "90.00", "27.00"),
    (2, "C1", "P2", 1, "200.00", "0.00", "200.00", "200.00", "40.00"),
    (3, "C2", "P2", 1, "100.00", "0.50", "100.00", "50.00", "10.00"),
    (4, "NAN", "P3", 3, "10.00", "0.00", "30.00", "30.00", "12.00"),
    (5, "C3", "P9", 1, "5.00", "0.00", "5.00", "5.00", "2.00"),
]
FEED = [
    # order_id, order_date, quantity, unit_price, discount_pct
    (" 1", "2025-01-01", "2", "50.00", "0.1"), ("1 ", "2025-01-01", "2.0", "50.00", "0.10"), ("2", "2025-01-02", "1", "200.00", "0"),
    ("3", "2025-02-30", "1", "100.00", "0.5"), ("4", "2025-01-04", "two", "10.00", "0"), ("5", "2025-01-05", "1", "5.00", "1.5"),
    (None, "2025-01-05", "1", "30.00", "0"), ("6", "2025-01-06", "0", "7.00", "0"), ("7", "2025-01-07", "1", None, "0"),
]


@pytest.fixture(scope="module")
def gold(spark):
    row = dict.fromkeys(schemas.FACT_COLUMNS) | {"sales_channel": "Shop", "payment_method": "Cash", "rep_id": 1, "time_id": 1}
    names = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "gross_revenue", "net_revenue", "gross_profit"]
    rows = [row | dict(zip(names, [*r[:4], *map(D, r[4:])])) for r in FACTS]
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FACT_ORDER)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("P1", "a", "Electronics", "Smartphones", "x"), ("P2", "b", "Electronics", "Laptops", "x"),
                                  ("P3", "c", "Accessories", None, "x")], schemas.DIM_PRODUCT)


@pytest.fixture(scope="module")
def raw(spark):
    names = ["order_id", "order_date", "quantity", "unit_price", "discount_pct"]
    row = dict.fromkeys(schemas.RAW_COLUMNS, "x") | {"source_file": "f", "landed_at": dt.datetime(2025, 2, 1)}
    return spark.createDataFrame([tuple((row | dict(zip(names, r))).values()) for r in FEED], schemas.RAW_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_customers_with_several_orders_are_recurring(gold):
    assert rows(marts.customer_recurrence(gold)) == [("C1", 2, "Recorrente"), ("C2", 1, "Novo"), ("C3", 1, "Novo"), ("NAN", 1, "Novo")]


def test_totals_and_groups(gold, products):
    assert marts.gold_totals(gold).first().asDict() == {"net_revenue": D("375.00"), "orders": 5, "avg_ticket": 75.0, "gross_profit": D("91.00")}
    assert rows(marts.distinct_categories(products)) == [("Accessories",), ("Electronics",)]
    assert rows(marts.top_categories(gold, products)) == [(1, "Laptops", D("250.00")), (2, "Smartphones", D("90.00"))]
    assert rows(marts.category_margins(gold, products)) == [
        ("Laptops", D("250.00"), D("50.00"), 0.2), ("Smartphones", D("90.00"), D("27.00"), 0.3), (None, D("30.00"), D("12.00"), 0.4)]


def test_churn_shares(spark):
    customers = spark.createDataFrame([(f"C{i}", None, None, None, None, None, None, flag) for i, flag in enumerate(["0", "0", "1", None])], schemas.DIM_CUSTOMER)
    assert rows(marts.churn_retention(customers)) == [("0", 2, 0.5), ("1", 1, 0.25), (None, 1, 0.25)]


def test_cleaning_stages(raw):
    # Order 1 came twice alike; order 3 has no valid date; the others fail a number's rule.
    assert cleaning.cleaning_row_counts(raw).first().asDict() == {"raw_rows": 9, "valid_amounts": 4, "deduplicated": 3, "silver_rows": 2}
    valid = [(r.order_id, r.quantity, r.unit_price, r.discount_pct) for r in profiles.filter_valid_amounts_rows(raw).collect()]
    assert sorted(valid, key=str) == [(1, 2.0, 50.0, 0.1), (1, 2.0, 50.0, 0.1), (2, 1.0, 200.0, 0.0), (3, 1.0, 100.0, 0.5), (None, 1.0, 30.0, 0.0)]


def test_reconciliation(raw, gold, products):
    # Orders 1 to 7; 2 * 50 twice, 200, 100, 5, 30 and 0 * 7.
    assert rows(quality.reconcile_order_count(raw, gold)) == [(7, 5, False)]
    assert rows(quality.reconcile_revenue(raw, gold.union(gold))) == [(D("535.00"), D("435.00"), False)]
    assert rows(quality.orphan_products(gold, products)) == [("P9",)]
    audit = quality.audit_gold(raw, gold.union(gold), products).first()
    assert (audit.net_revenue, audit.orders, audit.avg_ticket, audit.gross_profit) == (D("375.00"), 5, 75.0, D("91.00"))
    assert (audit.orders_passed, audit.revenue_passed, audit.orphan_products, audit.orphans_passed) == (False, False, 1, False)
    matching = raw.where("order_id in ('2', '5')")
    kept = gold.where("order_id in (2, 5)")
    audit = quality.audit_gold(matching, kept, products.union(products.limit(1).replace("P1", "P9")))
    assert [r[c] for r in audit.collect() for c in ("orders_passed", "revenue_passed", "orphans_passed")] == [True] * 3


def test_exports_change_together(spark, gold, products, run_dir, monkeypatch):
    names = {"fact_order": schemas.FACT_ORDER, "dim_product": schemas.DIM_PRODUCT}
    read = lambda: [rows(layers.scan_gold(spark, run_dir, name, schema, fmt)) for name, schema in names.items() for fmt in ("csv", "parquet")]
    layers.export_gold({"fact_order": gold, "dim_product": products}, run_dir)
    first = read()
    assert first == [rows(gold)] * 2 + [rows(products)] * 2
    write, written = layers.write_table, []
    monkeypatch.setattr(layers, "write_table", lambda *args: written.append(args) or (write(*args) if len(written) < 4 else 1 / 0))
    with pytest.raises(ZeroDivisionError):
        layers.export_gold({"fact_order": gold.limit(1), "dim_product": products.limit(1)}, run_dir)
    assert read() == first
    monkeypatch.undo()
    layers.export_gold({"fact_order": gold.where("order_id = 1"), "dim_product": products}, run_dir)
    assert [len(r) for r in read()] == [1, 1, 3, 3]
