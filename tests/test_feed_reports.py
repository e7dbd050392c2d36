"""Reports over the cleaned and raw feed against plain Python replays of their rules, on
the small tables and on the copy with nulls, repeated rows and repeated keys."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import approx, cleaning, profiles, quality, versions
from ledgerlake.sources import layers, tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_dir):
    """The raw feed, the cleaned feed, and the rows of both."""
    folder = str(data_dir / request.param)
    raw = tables.sales_feed(spark, folder)
    silver = layers.staged(cleaning.clean_sales(raw), "test-silver")
    return folder, raw, silver, raw.collect(), silver.collect()


def by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys)].append(row)
    return groups


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def cents(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def line(row):
    return Decimal(repr(row.quantity)) * Decimal(repr(row.unit_price))


def test_customer_history_starts_a_version_at_each_change(feed):
    _, _, silver, _, rows = feed
    want = []
    for (customer,), own in by(rows, "customer_id").items():
        points = sorted({(r.order_date, *[(r[c] is None, r[c] or "") for c in profiles.HISTORY_ATTRIBUTES]) for r in own})
        starts = [p for i, p in enumerate(points) if i == 0 or p[1:] != points[i - 1][1:]]
        for start, later in zip(starts, [*starts[1:], None]):
            want.append((customer, start[0], *[None if missing else v for missing, v in start[1:]],
                         later and later[0], later is None))
    assert found(profiles.customer_history_scd2(silver)) == sorted(want, key=str)


def test_order_versions_and_baskets(feed):
    _, _, silver, _, rows = feed
    want = []
    for (order,), own in by(rows, "order_id").items():
        dates = by(own, "order_date")
        if len(own) > 1:
            lines = max(len({r.product_id for r in version}) for version in dates.values())
            want.append((order, len(own), len(dates), lines, min(dates)[0], max(dates)[0]))
    assert found(profiles.order_version_history(silver)) == sorted(want, key=str)

    baskets = [{r.product_id for r in own} for own in by(rows, "order_id", "order_date").values()]
    single = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in profiles.product_basket_pairs(silver).collect()}
    assert got == {(a, b): (n, pytest.approx(n / len(baskets)), pytest.approx(n / single[a]), pytest.approx(n / single[b]))
                   for (a, b), n in pairs.items() if n > 1}


def test_largest_customers_and_products(feed):
    _, _, silver, _, rows = feed
    total = sum(map(line, rows))
    top = sorted(by(rows, "customer_id").items(), key=lambda g: (-len(g[1]), g[0]))[:10]
    got = profiles.hot_customer_share(silver).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [
        (i, customer, len(own), pytest.approx(len(own) / len(rows)), pytest.approx(sum(r.quantity for r in own)),
         cents(sum(map(line, own))), pytest.approx(float(sum(map(line, own)) / total)))
        for i, ((customer,), own) in enumerate(top, 1)]
    units = {p: sum(r.quantity for r in own) for (p,), own in by(rows, "product_id").items()}
    heavy = {p: u for p, u in units.items() if u >= 0.01 * sum(units.values())}
    assert {r.product_id: r.units for r in approx.approx_top_products(silver).collect()} == heavy


def test_distinct_customers_are_estimated_within_five_percent(feed):
    _, _, silver, _, rows = feed
    months = defaultdict(list)
    for r in rows:
        months[r.order_date.date().replace(day=1)].append(r.customer_id)
    got = {r.month: r for r in approx.approx_distinct_customers_monthly(silver).collect()}
    assert got.keys() == months.keys()
    for month, customers in months.items():
        assert got[month].rows == len(customers)
        assert got[month].customers == pytest.approx(len(set(customers)), rel=0.05, abs=1)


def test_attribute_conflicts_and_dropped_orders(feed):
    _, _, silver, _, _ = feed
    base = layers.staged(versions.latest_order_versions(silver), "test-newest")
    rows, want = base.collect(), []
    for entity, key, attributes in (("customer", "customer_id", schemas.CUSTOMER_ATTRIBUTES), ("product", "product_id", schemas.PRODUCT_ATTRIBUTES)):
        for (member,), own in by(rows, key).items():
            variants = {tuple(r[a] for a in attributes) for r in own}
            if len(variants) > 1:
                want.append((entity, member, len(variants), len(own)))
    assert found(profiles.customer_attribute_conflicts(base)) == sorted(want, key=str)
    assert found(quality.orders_dropped_without_rep(base)) == sorted(
        [(r.order_id, r.customer_id, r.product_id, r.order_date, cents(line(r))) for r in rows if r.sales_rep is None], key=str)


def test_resent_orders_show_what_the_feed_changed(feed, spark):
    folder, _, silver, _, _ = feed
    gold = tables.gold_fact(spark, folder)
    stored, want = {r.order_id: r for r in gold.collect()}, []
    base = versions.latest_order_versions(silver)
    for r in base.collect():
        if r.order_id in stored:
            s, discount = stored[r.order_id], Decimal(repr(r.discount_pct))
            net = cents(line(r) * (1 - discount))
            now = (Decimal(repr(r.quantity)).quantize(Decimal(1), ROUND_HALF_UP), cents(Decimal(repr(r.unit_price))), cents(discount))
            want.append((r.order_id, s.net_revenue, net, net - s.net_revenue, now != (s.quantity, s.unit_price, s.discount_pct)))
    assert want and found(quality.resent_stored_orders(base, gold)) == sorted(want, key=str)


def test_redelivered_files_compare_whole_deliveries(feed):
    _, raw, _, rows, _ = feed
    want = []
    for (name,), own in by(rows, "source_file").items():
        deliveries = by(own, "landed_at")
        if len(deliveries) > 1:
            contents = [Counter(tuple(r)[2:] for r in d) for d in deliveries.values()]
            want.append((name, len(deliveries), min(deliveries)[0], max(deliveries)[0], all(c == contents[0] for c in contents)))
    assert found(profiles.redelivered_files(raw)) == sorted(want, key=str)


def test_copies_and_missing_cells_of_the_raw_feed(feed):
    _, raw, _, rows, _ = feed
    copies = Counter(tuple(r)[2:] for r in rows)
    assert found(profiles.exact_duplicate_counts(raw)) == sorted([(*r, n) for r, n in copies.items()], key=str)
    want = []
    for c in schemas.FEED_COLUMNS:
        texts = [r[c] for r in rows]
        present = {t for t in texts if t is not None}
        want.append((c, len(rows), sum(t is None or t in profiles.MISSING_TOKENS for t in texts), len(present),
                     max(map(len, present), default=None)))
    assert found(profiles.column_null_profile(raw)) == sorted(want, key=str)


def parsed_day(text):
    """The day that a date text names, or None."""
    for form, length in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19)):
        if text is not None and len(text.strip()) == length:
            try:
                return dt.datetime.strptime(text.strip(), form).date()
            except ValueError:
                pass
    return None


def test_lateness_and_undated_rows_per_delivery(feed):
    _, raw, _, rows, _ = feed
    want = []
    for (name, landed), own in by(rows, "source_file", "landed_at").items():
        lags = [(landed.date() - day).days for r in own if (day := parsed_day(r.order_date))]
        want.append((name, landed, len(lags), sum(lag > 2 for lag in lags), max(lags, default=None), sum(lag < 0 for lag in lags)))
    assert found(profiles.late_arrivals(raw)) == sorted(want, key=str)
    assert found(profiles.undated_per_file(raw)) == sorted(
        [(name, len(own), sum(parsed_day(r.order_date) is None for r in own)) for (name,), own in by(rows, "source_file").items()], key=str)


def test_rejected_and_kept_rows_make_up_the_feed(feed):
    _, raw, silver, rows, _ = feed
    report = profiles.file_quality_report(raw).agg(
        F.sum("rows"), F.sum("passed"), *[F.sum(c) for c in ("rejected_order_id", "rejected_quantity", "rejected_unit_price",
                                                             "rejected_discount", "rejected_date")]).first()
    assert report[0] == len(rows) == sum(report[1:])
    assert sum(report[2:]) == cleaning.quarantine_rejected_rows(raw).count()
    assert silver.count() <= report[1]


def test_redelivered_rows_are_compared_by_key(feed, capsys):
    profiles.redelivered_files(feed[1]).explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "customer_name" in line]


def test_repeated_rows_of_a_file_are_counted_by_key(feed, capsys):
    profiles.file_quality_report(feed[1]).explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "customer_name" in line]
