"""Two hand-computed batches loaded into an empty warehouse, reruns and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import marts, quality
from ledgerlake.plans import pipeline
from ledgerlake.plans.warehouse import Warehouse, build_warehouse

# Made-up orders for the test; columns not listed hold one constant.
BATCH_1 = [
    # order_id, order_date, customer_id, churn_flag, product_id, sub_category, sales_rep, quantity, unit_price, discount
    ("1", "2024-01-05", " c1 ", "0", "p1", " smartphones", "Ana", "2", "500.00", "0.10"),
    ("1", "2024-01-05", "C1", "0", "P1", "SMARTPHONES", "Ana", "2", "500.00", "0.10"),
    ("2", "2024-02-01", "C1", "0", "P2", "Laptops", "Bo", "1", "1000.00", "0.00"),
    ("2", "2024-04-01", "C1", "0", "P2", "Laptops", "Bo", "1", "1200.00", "0.25"),
    ("3", "2024-02-29", "C2", "1", "P3", "Peripherals", "Ana", "1", "10.05", "0.125"),
    ("4", "2024-12-31", "C3", "0", "P4", "Tablets", "Bo", "1", "300.00", "1.00"),
    ("5", "2024-12-31", "C3", "0", "P4", "Tablets", "Bo", "3", "0.00", "0.00"),
    ("6", "2024-07-01", None, "0", "P4", "Tablets", "Ana", "1", "100.00", "0.00"),
    ("7", "2024-07-02", "C4", "1", "P1", "Smartphones", None, "1", "500.00", "0.00"),
    ("8", "2024-08-01", "C5", "0", "P4", "Tablets", "Ana", "0", "100.00", "0.00"),
    ("9", "2024-08-01", "C5", "0", "P4", "Tablets", "Ana", "1", "-1.00", "0.00"),
    ("10", "2024-08-01", "C5", "0", "P4", "Tablets", "Ana", "1", "100.00", "1.01"),
    ("11", "2024-08-01", "C5", "0", "P4", "Tablets", "Ana", "1", "100.00", "-0.01"),
    ("12", "2024-08-01", "C5", "0", "P4", "Tablets", "Ana", "1", "100.00", None),
    ("13", "2024-02-30", "C5", "0", "P4", "Tablets", "Ana", "1", "100.00", "0.00"),
]
BATCH_2 = [
    ("1", "2025-01-01", "C1", "1", "P1", "Smartphones", "Ana", "9", "500.00", "0.00"),
    ("14", "2023-06-01", "C2", "1", "P3", "Laptops", "Abe", "1", "100.00", "0.00"),
]
LISTED = ["order_id", "order_date", "customer_id", "churn_flag", "product_id", "sub_category",
          "sales_rep", "quantity", "unit_price", "discount_pct"]


def feed(spark, rows, source_file="batch.csv", landed_at=dt.datetime(2025, 1, 2)):
    constants = {c: "x" for c in schemas.FEED_COLUMNS}
    constants.update(operating_expenses="10.00", cash_balance="1.00", debt_balance="2.00",
                     monthly_burn="3.00", category="Electronics", sales_channel="e-commerce",
                     payment_method="credit_card", region="south", first_purchase_date="2020-01-01",
                     last_purchase_date="2024-12-31")
    out = []
    for r in rows:
        values = dict(constants, **dict(zip(LISTED, r)))
        out.append((source_file, landed_at, *[values[c] for c in schemas.FEED_COLUMNS]))
    return spark.createDataFrame(out, schemas.RAW_SCHEMA)


@pytest.fixture
def loaded(spark, run_dir):
    wh = Warehouse(spark, f"{run_dir}/wh")
    silver = pipeline.clean_to_silver(spark, feed(spark, BATCH_1), f"{run_dir}/silver1")
    appended = build_warehouse(wh, silver, "batch-1")
    return wh, silver, appended


def test_first_load_matches_hand_computation(loaded):
    wh, silver, appended = loaded
    assert silver.count() == 7 + 1  # order 2 has two versions; W1 picks later
    facts = {r.order_id: r for r in appended.collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 6]
    expect = {
        1: ("C1", "0.10", "1000.00", "900.00", "630.00", "270.00", "260.00"),
        2: ("C1", "0.25", "1200.00", "900.00", "720.00", "180.00", "170.00"),
        3: ("C2", "0.13", "10.05", "8.79", "3.52", "5.28", "-4.72"),
        4: ("C3", "1.00", "300.00", "0.00", "0.00", "0.00", "-10.00"),
        5: ("C3", "0.00", "0.00", "0.00", "0.00", "0.00", "-10.00"),
        6: ("NAN", "0.00", "100.00", "100.00", "60.00", "40.00", "30.00"),
    }
    for oid, (cust, disc, *money) in expect.items():
        r = facts[oid]
        assert r.customer_id == cust and r.discount_pct == Decimal(disc)
        assert [r.gross_revenue, r.net_revenue, r.cost_of_goods_sold, r.gross_profit, r.net_income] == \
            [Decimal(m) for m in money]
    reps = {r.sales_rep: r.rep_id for r in wh.read("dim_representative").collect()}
    assert reps == {"Ana": 1, "Bo": 2}
    assert wh.read("dim_customer").count() == 5 and wh.read("dim_product").count() == 4
    days = {r.date: r.time_id for r in wh.read("dim_time").collect()}
    assert len(days) == 6 and days[dt.date(2024, 1, 5)] == 1 and days[dt.date(2024, 12, 31)] == 6
    kpi = marts.sales_kpis(wh.read("fact_order")).first()
    assert (kpi.qtd_pedidos, kpi.total_itens_vendidos) == (6, 9)
    assert kpi.faturamento_liquido_total == Decimal("1908.79")
    assert abs(kpi.ticket_medio - 318.131667) < 1e-6


def test_second_batch_is_incremental_and_reruns_change_nothing(spark, loaded, run_dir):
    wh, silver1, _ = loaded
    silver2 = pipeline.clean_to_silver(spark, feed(spark, BATCH_2), f"{run_dir}/silver2")
    appended = {r.order_id: r for r in build_warehouse(wh, silver2, "batch-2").collect()}
    assert sorted(appended) == [14]
    assert appended[14].cost_of_goods_sold == Decimal("40.00")  # stored P3 is Peripherals
    reps = {r.sales_rep: r.rep_id for r in wh.read("dim_representative").collect()}
    assert reps["Abe"] == 3
    days = {r.date: r.time_id for r in wh.read("dim_time").collect()}
    assert days[dt.date(2023, 6, 1)] == 7 and days[dt.date(2025, 1, 1)] == 8
    c1 = wh.read("dim_customer").where("customer_id = 'C1'").first()
    assert c1.churn_flag == "0"
    before = {n: sorted(map(tuple, wh.read(n).collect()), key=str) for n in schemas.TABLES}
    assert build_warehouse(wh, silver1, "batch-1").count() == 0
    assert build_warehouse(wh, silver2, "batch-2").count() == 0
    assert build_warehouse(wh, silver2, "batch-2-again").count() == 0
    after = {n: sorted(map(tuple, wh.read(n).collect()), key=str) for n in schemas.TABLES}
    assert before == after
    assert marts.sales_kpis(wh.read("fact_order")).first().faturamento_liquido_total == Decimal("2008.79")


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3, 4, 5])
def test_restart_after_stop_reaches_the_uninterrupted_state(spark, run_dir, stop_after):
    silver = pipeline.clean_to_silver(spark, feed(spark, BATCH_1 + BATCH_2), f"{run_dir}/silver")
    clean = Warehouse(spark, f"{run_dir}/clean")
    build_warehouse(clean, silver, "load")
    stopped = Warehouse(spark, f"{run_dir}/stopped")
    with pytest.raises(InterruptedError):
        build_warehouse(stopped, silver, "load", stop_after=stop_after)
    build_warehouse(stopped, silver, "load")
    for name in schemas.TABLES:
        assert sorted(map(tuple, stopped.read(name).collect()), key=str) == \
            sorted(map(tuple, clean.read(name).collect()), key=str)
    assert quality.check_unique_keys({n: stopped.read(n) for n in schemas.TABLES}).count() == 0


def test_bad_keys_stop_the_load_before_writing(spark, run_dir):
    from ledgerlake.plans.warehouse import LoadRejected
    wh = Warehouse(spark, f"{run_dir}/wh")
    silver = pipeline.clean_to_silver(spark, feed(spark, BATCH_1), f"{run_dir}/silver")
    # Two stored members named alike make the name-to-id lookup ambiguous for the fact.
    wh.write_load("dim_representative", spark.createDataFrame([(1, "Ana"), (2, "Ana")], "rep_id bigint, sales_rep string"), "seed")
    with pytest.raises(LoadRejected):
        build_warehouse(wh, silver, "load")
    assert wh.read("fact_order").count() == 0
    assert F is not None


def batches_one_by_one(spark, run_dir, raw):
    """Brute force: clean and load each delivery on its own, in landing order."""
    wh = Warehouse(spark, f"{run_dir}/one-by-one")
    deliveries = sorted(raw.select("source_file", "landed_at").distinct().collect(),
                        key=lambda r: (r.landed_at, r.source_file))
    appended = []
    for i, d in enumerate(deliveries):
        rows = raw.where((F.col("source_file") == d.source_file) & (F.col("landed_at") == d.landed_at))
        silver = pipeline.clean_to_silver(spark, rows, f"{run_dir}/silver-{i}")
        appended += build_warehouse(wh, silver, f"delivery-{i}").collect()
    return wh, appended


def four_deliveries(spark):
    day = dt.datetime(2025, 1, 2)
    return (feed(spark, BATCH_2, "b.csv", day + dt.timedelta(hours=1))
            .unionByName(feed(spark, BATCH_1, "a.csv", day))
            .unionByName(feed(spark, BATCH_2[:1], "b.csv", day + dt.timedelta(hours=5)))
            .unionByName(feed(spark, [("7", "2024-07-03", "C4", "1", "P1", "Smartphones", "Cy", "1", "5.00", "0")],
                              "c.csv", day + dt.timedelta(hours=2))))


def contents(wh):
    return {name: sorted(map(tuple, wh.read(name).collect()), key=str) for name in schemas.TABLES}


def test_batches_in_order_equal_loading_one_by_one(spark, run_dir, at_once=3):
    raw = four_deliveries(spark)
    wh = Warehouse(spark, f"{run_dir}/set")
    got = pipeline.load_batches_in_order(wh, raw, at_once).collect()
    ref_wh, want = batches_one_by_one(spark, run_dir, raw)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert contents(wh) == contents(ref_wh)
    assert pipeline.load_batches_in_order(wh, raw, at_once).count() == 0


def test_steps_follow_rows_and_not_the_number_of_files(spark, run_dir):
    one = four_deliveries(spark).limit(1)
    many = one.crossJoin(spark.range(1, 81)).withColumns({"source_file": F.format_string("%03d.csv", "id"), "order_id": F.col("id").cast("string")}).drop("id")
    whole, stepwise = Warehouse(spark, f"{run_dir}/whole"), Warehouse(spark, f"{run_dir}/stepwise")
    pipeline.load_batches_in_order(whole, many)
    assert whole.loads().count() == 1 and whole.deliveries().count() == 80
    pipeline.load_batches_in_order(stepwise, many, step_rows=40)
    assert stepwise.loads().count() == 2
    assert contents(stepwise) == contents(whole)


def test_stopped_batches_go_on_at_the_first_one_not_loaded(spark, run_dir, monkeypatch):
    raw = four_deliveries(spark)
    whole = Warehouse(spark, f"{run_dir}/whole")
    pipeline.load_batches_in_order(whole, raw)
    wh, write, written = Warehouse(spark, f"{run_dir}/stopped"), Warehouse.write_load, []

    def failing(self, name, rows, load_id):
        if len(written) == 8:  # the fourth relation of the second batch
            raise InterruptedError
        written.append(load_id)
        write(self, name, rows, load_id)

    monkeypatch.setattr(Warehouse, "write_load", failing)
    with pytest.raises(InterruptedError):
        pipeline.load_batches_in_order(wh, raw, at_once=1)
    assert [r.load_id for r in wh.loads().collect()] == [written[0]]
    monkeypatch.undo()
    pipeline.load_batches_in_order(wh, raw, at_once=1)
    assert contents(wh) == contents(whole)
    assert wh.loads().where(F.col("load_id") == written[-1]).count() == 1  # finished, not begun anew
    assert wh.loads().count() == 4
