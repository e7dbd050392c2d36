"""Upkeep of a stored warehouse, CSV exports and order outcomes, on made-up orders."""

import csv
import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlake import schemas
from ledgerlake.operators import quality
from ledgerlake.plans import maintenance, pipeline, warehouse
from ledgerlake.plans.warehouse import Warehouse, build_warehouse

ORDER = dict.fromkeys(schemas.FEED_COLUMNS, "x") | {
    "order_id": "1", "order_date": "2025-01-01", "first_purchase_date": "2024-01-01", "last_purchase_date": None,
    "churn_flag": "0", "customer_id": "C1", "product_id": "P1", "sales_rep": "Ana", "region": "South", "quantity": "2",
    "unit_price": "10.00", "discount_pct": "0.1", "operating_expenses": "1.00", "cash_balance": "1.00",
    "debt_balance": "1.00", "monthly_burn": "1.00"}


def feed(spark, *orders):
    rows = [ORDER | {"source_file": "f1", "landed_at": datetime.datetime(2025, 2, 1)} | order for order in orders]
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_SCHEMA)


@pytest.fixture
def load(spark, run_dir):
    """A warehouse with the given orders loaded."""
    def load(*orders):
        wh = Warehouse(spark, f"{run_dir}/wh")
        build_warehouse(wh, pipeline.clean_to_silver(spark, feed(spark, *orders), f"{run_dir}/first"), "first")
        return wh
    return load


def silver(spark, run_dir, *orders):
    return pipeline.clean_to_silver(spark, feed(spark, *orders), f"{run_dir}/later")


def test_only_later_versions_correct_stored_orders(spark, run_dir, load):
    wh = load({}, {"order_id": "2"}, {"order_id": "3"})
    newer = silver(spark, run_dir, {"order_date": "2025-01-02", "quantity": "5", "sales_rep": "Bo", "operating_expenses": None},
                   {"order_id": "2", "quantity": "9"}, {"order_id": "4", "order_date": "2025-01-03"})
    for _ in range(2):
        fact = {r.order_id: r for r in maintenance.apply_order_corrections(wh, newer).collect()}
        assert {k: r.quantity for k, r in fact.items()} == {1: 5, 2: 2, 3: 2}
        assert fact[1].rep_id == 2 and fact[1].operating_expenses is None and fact[1].net_revenue == Decimal("45.00")
        assert [r.rep_id for r in wh.read("dim_representative").orderBy("rep_id").collect()] == [1, 2]
    build_warehouse(wh, newer, "second")  # a later load adds to the corrected fact
    assert sorted(r.order_id for r in wh.read("fact_order").collect()) == [1, 2, 3, 4]


def test_a_correction_writes_only_the_slices_it_touches(spark, run_dir, load, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_LAYERS", 3)
    load(*({"order_id": str(i)} for i in range(1, 31)))
    wh = Warehouse(spark, f"{run_dir}/wh", slice_rows=2)
    fact = lambda **at: sorted((r.order_id, r.quantity) for r in wh.read("fact_order", **at).collect())
    build_warehouse(wh, silver(spark, run_dir, {"order_id": "31"}), "second")
    want = dict.fromkeys(range(1, 32), 2)

    def correct(order, day):
        newer = silver(spark, run_dir, {"order_id": str(order), "order_date": f"2025-01-{day:02}", "quantity": str(day)})
        maintenance.apply_order_corrections(wh, newer)
        want[order] = day
        assert fact() == sorted(want.items())
        return spark.read.parquet(wh.path(wh._layers("fact_order")[-1].folder)).count()

    assert correct(7, 3) < 16 and correct(31, 4) < 16
    changed = len(wh._layers("fact_order"))
    correct(31, 4)
    assert len(wh._layers("fact_order")) == changed == 3  # nothing was left to correct
    assert build_warehouse(wh, silver(spark, run_dir, *({"order_id": str(i)} for i in (7, 31, 40))), "third").count() == 1
    want[40] = 2
    before = sorted(want.items())
    assert correct(7, 5) == 32 and len(wh._layers("fact_order")) == 1  # so many layers become one
    assert fact(as_of="third") == before and fact(as_of="second") == [(i, 2) for i in range(1, 32)]


def test_customers_take_their_newest_known_attributes(spark, run_dir, load):
    wh = load({}, {"order_id": "2", "customer_id": None}, {"order_id": "3", "customer_id": "C3"})
    newer = silver(spark, run_dir, {"order_id": "5", "order_date": "2025-01-05", "churn_flag": "1", "region": None, "first_purchase_date": None},
                   {"order_id": "4", "order_date": "2025-01-04", "churn_flag": "0", "region": "North"},
                   {"order_id": "6", "customer_id": None, "churn_flag": "1"}, {"order_id": "7", "customer_id": "C7"})
    for _ in range(2):
        found = {r.customer_id: r for r in maintenance.refresh_customers(wh, newer).collect()}
        assert {k: (r.churn_flag, r.region) for k, r in found.items()} == {
            "C1": ("1", "South"), "NAN": ("0", "South"), "C3": ("0", "South"), "C7": ("0", "South")}
        assert found["C1"].first_purchase_date == datetime.date(2024, 1, 1)


def test_repair_makes_keys_hold(spark, load):
    wh = load({}, {"order_id": "2", "sales_rep": " ANA"}, {"order_id": "3", "sales_rep": "Bo"})
    fact = wh.read("fact_order")
    orphan = fact.where("order_id = 3").replace("P1", "P9", ["product_id"]).replace(3, 4, ["order_id"])
    wh.replace("fact_order", fact.unionByName(fact.where("order_id = 1")).unionByName(orphan))
    for _ in range(2):
        repaired = {r.order_id: r.rep_id for r in maintenance.repair_warehouse(wh).collect()}
        assert repaired.keys() == {1, 2, 3} and repaired[1] == repaired[2] != repaired[3]
        assert wh.read("fact_order").count() == 3 and wh.read("dim_representative").count() == 2
        aside = spark.read.parquet(wh.path(maintenance.UNKNOWN_KEYS)).collect()
        assert [(r.order_id, r.product_id) for r in aside] == [(4, "P9")]
    dims = {name: wh.read(name) for name in schemas.DIMENSIONS}
    assert quality.check_foreign_keys(wh.read("fact_order"), dims).isEmpty()


def test_every_order_has_an_outcome(spark, load):
    stored = load({"order_id": "1"}).read("fact_order")
    raw = feed(spark, {}, {}, {"order_id": "2", "quantity": "0"}, {"order_id": "3", "sales_rep": None},
               {"order_id": "4", "order_date": "2025-01-03", "quantity": "3"}, {"order_id": "4"}, {"order_id": "z"})
    rows = quality.trace_order_outcomes(raw, stored).orderBy("order_id").collect()
    assert [(r.order_id, r.outcome, r.feed_rows, r.clean_rows, float(r.feed_revenue), float(r.gold_revenue), float(r.gap)) for r in rows] == [
        (1, "stored", 2, 1, 40, 20, 20), (2, "rejected", 1, 0, 0, 0, 0),
        (3, "no_representative", 1, 1, 20, 0, 20), (4, "loaded", 2, 2, 50, 30, 20)]


def write_csv(folder, name, columns, *orders):
    Path(folder).mkdir(parents=True, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", restval="", lineterminator="\n")
        writer.writeheader()
        writer.writerows(ORDER | order for order in orders)


def test_csv_exports_are_loaded_by_header_name(spark, run_dir):
    exports, odd = f"{run_dir}/exports", ' a "b", c\\\nd '
    write_csv(exports, "one.csv", schemas.FEED_COLUMNS, {"product_name": odd})
    write_csv(exports, "two.csv", ["extra", *reversed(schemas.FEED_COLUMNS)], {"order_id": "2", "product_id": "P2", "quantity": "7"})
    write_csv(exports, "old.csv", schemas.FEED_COLUMNS, {"order_id": "3"})
    write_csv(exports, "none.csv", schemas.FEED_COLUMNS)
    landed = spark.createDataFrame([("old.csv", None, 1)], "file_name string, landed_at timestamp_ntz, row_count long")
    run = lambda: pipeline.load_csv_exports(spark, exports, landed, f"{run_dir}/flow").collect()
    assert sorted((r.order_id, r.quantity) for r in run()) == [(1, 2), (2, 7)]
    products = Warehouse(spark, f"{run_dir}/flow/warehouse").read("dim_product")
    assert {r.product_id: r.product_name for r in products.collect()} == {"P1": odd, "P2": "x"}
    assert run() == []
    write_csv(exports, "bad.csv", schemas.FEED_COLUMNS[1:], {})
    with pytest.raises(ValueError, match="bad.csv.*order_id"):
        run()
