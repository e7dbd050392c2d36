"""Reports on how sales change, and the stored summary, against plain replays over small tables."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import cleaning, marts, profiles, versions
from ledgerlake.plans import maintenance
from ledgerlake.plans.sales_summary import SalesSummary
from ledgerlake.plans.warehouse import Warehouse, build_warehouse
from ledgerlake.sources.layers import staged
from ledgerlake.sources.tables import gold_fact, sales_feed, stored_table

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def silver(spark, folder):
    return staged(cleaning.clean_sales(sales_feed(spark, folder)), "silver")


def members(spark, folder, name):
    rows = stored_table(spark, folder, name).collect()
    return {r[0]: r for r in rows}


def test_bridge_explains_each_change(spark, folder):
    days, products = members(spark, folder, "dim_time"), members(spark, folder, "dim_product")
    sums = defaultdict(lambda: [0, 0, 0])
    for r in gold_fact(spark, folder).collect():
        if r.time_id in days:
            for i, c in enumerate(("quantity", "gross_revenue", "net_revenue")):
                sums[days[r.time_id].year, r.product_id][i] += r[c]
    years = {year for year, _ in sums}
    want = defaultdict(lambda: [0.0] * 6)
    for year in years & {y + 1 for y in years}:
        for product in {p for y, p in sums if y in (year, year - 1)}:
            Q, G, N = map(float, sums.get((year, product), (0, 0, 0)))
            q, g, n = map(float, sums.get((year - 1, product), (0, 0, 0)))
            effects = [n * (Q / q - 1), n * (G / g - Q / q), N - n * G / g, 0] if min(Q, G, q, g) > 0 else [0, 0, 0, N - n]
            group = want[year, products[product].sub_category if product in products else None]
            group[:] = [a + b for a, b in zip(group, [N, n, *effects])]
    got = {(r[0], r[1]): r[2:] for r in marts.revenue_bridge(gold_fact(spark, folder), *(stored_table(spark, folder, n) for n in ("dim_time", "dim_product"))).collect()}
    assert set(got) == set(want) and len(want) > 5
    for key, row in got.items():
        assert [float(x) for x in row] == pytest.approx(want[key], abs=0.011)
        assert float(row[0] - row[1]) == pytest.approx(sum(row[2:]), abs=0.05)


def test_recommendations_match_comparing_all_products(spark, folder):
    fact = stored_table(spark, folder, "fact_order")
    # Few products, so that customers share them; made up from the stored ids.
    fact = fact.withColumn("product_id", F.concat(F.lit("P"), F.pmod(F.xxhash64("product_id"), F.lit(12)))) \
        .withColumn("customer_id", F.when(F.col("customer_id") == "NAN", "NAN").otherwise(F.concat(F.lit("C"), F.pmod(F.xxhash64("customer_id"), F.lit(60)))))
    bought = defaultdict(set)
    for r in fact.where("customer_id <> 'NAN'").collect():
        bought[r.customer_id].add(r.product_id)
    buyers = Counter(p for products in bought.values() for p in products)
    both = Counter((a, b) for products in bought.values() for a in products for b in products if a != b)
    want = {}
    for customer, products in bought.items():
        scores = {b: round(sum(both[a, b] / math.sqrt(buyers[a] * buyers[b]) for a in products if both[a, b] > 1), 6) for b in set(buyers) - products}
        best = sorted((p for p in scores if scores[p] > 0), key=lambda p: (-scores[p], p))[:5]
        want |= {(customer, i): (p, scores[p]) for i, p in enumerate(best, 1)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in marts.recommend_products(fact).collect()}
    assert got == want and want


def test_revenue_as_known_matches_looking_back_from_each_month(spark, folder):
    # Deliveries lie in the same month at this size, so they are spread over months.
    feed = sales_feed(spark, folder)
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    spread = F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f), F.lit(f"2025-{3 * (i // 2) + i % 2 + 1:02}-28 10:00:00"))])
    feed = staged(feed.withColumn("landed_at", F.element_at(spread, F.col("source_file")).cast("timestamp_ntz")), "feed")
    want, before = {}, {}
    for day in sorted({r[0] for r in feed.select("landed_at").distinct().collect()}):
        sums, orders = defaultdict(Decimal), Counter()
        for r in versions.latest_order_versions(cleaning.clean_sales(feed.where(F.col("landed_at") <= day))).collect():
            month = r.order_date.date().replace(day=1)
            sums[month] += Decimal(str(r.quantity)) * Decimal(str(r.unit_price)) * (1 - Decimal(str(r.discount_pct)))
            orders[month] += 1
        now = {m: s.quantize(CENT, ROUND_HALF_UP) for m, s in sums.items()}
        want |= {(day.date().replace(day=1), m): (orders[m], now[m], now[m] - before[m] if m in before else None) for m in now}
        before = now
    got = {(r[0], r[1]): tuple(r[2:]) for r in profiles.revenue_as_known(feed.union(feed)).collect()}
    assert got == want and any(revision for *_, revision in want.values())


def summed_anew(wh):
    days, customers, products = ({r[0]: r for r in wh.read(n).collect()} for n in ("dim_time", "dim_customer", "dim_product"))
    groups = defaultdict(lambda: [0, set(), 0, 0, 0, 0])
    for r in wh.read("fact_order").distinct().collect():
        day, customer, product = days.get(r.time_id), customers.get(r.customer_id), products.get(r.product_id)
        group = groups[day and day.year, day and day.month, customer and customer.region, product and product.sub_category, r.sales_channel]
        group[1].add(r.customer_id)
        for i, x in ((0, 1), (2, r.quantity), (3, r.gross_revenue), (4, r.net_revenue), (5, r.gross_profit)):
            group[i] += x
    return {key: (n, len(ids), *rest) for key, (n, ids, *rest) in groups.items()}


def test_summary_follows_corrections_and_loads(spark, folder, silver, run_dir):
    wh = Warehouse(spark, f"{run_dir}/wh", seed=folder)
    summary = SalesSummary(wh, f"{run_dir}/summary")
    read = lambda: {tuple(r[:5]): tuple(r[5:]) for r in summary.read().collect()}
    summary.start()
    assert read() == summed_anew(wh)
    maintenance.apply_order_corrections(wh, silver)
    build_warehouse(wh, silver, "feed")
    summary.update()
    first = read()
    assert first == summed_anew(wh)
    summary.update()
    assert read() == first


def test_moved_products_change_costs_but_no_revenue(spark, folder, silver, run_dir):
    wh = Warehouse(spark, f"{run_dir}/wh", seed=folder)
    before, held = {r.order_id: r for r in wh.read("fact_order").collect()}, members(spark, folder, "dim_product")
    got = {r.order_id: r for r in maintenance.reclassify_products(wh, silver).collect()}
    newest = {}
    for r in sorted(versions.latest_order_versions(silver).collect(), key=lambda r: (r.order_date, r.order_id)):
        newest[r.product_id] = r.sub_category
    moved = {p: s for p, s in newest.items() if p in held and s not in (None, "Nan") and s != held[p].sub_category}
    rates = {"Smartphones": "0.70", "Laptops": "0.80", "Peripherals": "0.40"}
    for order, old in before.items():
        want = old.asDict()
        if old.product_id in moved:
            cost = (old.net_revenue * Decimal(rates.get(moved[old.product_id], "0.60"))).quantize(CENT, ROUND_HALF_UP)
            profit = old.net_revenue - cost
            want |= {"cost_of_goods_sold": cost, "gross_profit": profit, "net_income": None if old.operating_expenses is None else profit - old.operating_expenses}
        assert got[order].asDict() == want
    assert len(got) == len(before) and any(r.product_id in moved for r in before.values())
    assert {r[0]: r.sub_category for r in wh.read("dim_product").collect()} == {p: moved.get(p, r.sub_category) for p, r in held.items()}
    again = {tuple(r) for r in maintenance.reclassify_products(wh, silver).collect()}
    assert again == {tuple(r) for r in got.values()} and schemas.FACT_COLUMNS == list(got[order].asDict())
