"""Streaming jobs against the batch jobs and a row-by-row replay in plain Python."""

from decimal import ROUND_HALF_UP, Decimal

import datetime as dt
import pytest

from ledgerlake.operators import cleaning, versions
from ledgerlake.sources import tables
from ledgerlake.streaming import deliveries


@pytest.fixture(scope="module")
def small(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    return folder, tables.sales_feed(spark, folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streaming_clean_and_latest_equal_batch(spark, small, run_dir):
    _, feed = small
    silver = cleaning.clean_sales(feed)
    assert rows_of(deliveries.streaming_clean_silver(spark, feed, f"{run_dir}/c")) == rows_of(silver)
    assert rows_of(deliveries.streaming_latest_order_state(spark, feed, f"{run_dir}/l", buckets=4)) == \
        rows_of(versions.latest_order_versions(silver))


def replay(spark, feed):
    """Plain-Python replay: deliveries in landing order, repeats of kept rows ignored."""
    rows = deliveries.cleaned(feed).collect()
    by_delivery = {}
    for r in rows:
        by_delivery.setdefault((r.landed_at, r.source_file), []).append(r)
    order = sorted({(r.landed_at, r.source_file) for r in feed.select("landed_at", "source_file").collect()})
    kept, orders, customers, newest = set(), set(), set(), None
    totals, items, gross, days = [], 0.0, Decimal(0), {}
    for d in order:
        batch_newest = newest
        for r in by_delivery.get(d, []):
            key = tuple(r[c] for c in cleaning.schemas.FEED_COLUMNS)
            if key in kept:
                continue
            kept.add(key)
            orders.add(r.order_id)
            customers.add(r.customer_id)
            items += r.quantity
            line = Decimal(repr(r.quantity)) * Decimal(repr(r.unit_price))
            gross += line
            day = days.setdefault(r.order_date.date(), [0, Decimal(0), 0])
            if batch_newest is None or r.order_date >= batch_newest - dt.timedelta(days=7):
                day[0] += 1
                day[1] += line
            else:
                day[2] += 1
            newest = r.order_date if newest is None else max(newest, r.order_date)
        totals.append((d[1], d[0], len(kept), len(orders), len(customers), items,
                       gross.quantize(Decimal("0.01"), ROUND_HALF_UP)))
    return totals, days


def test_running_kpis_and_watermark_match_a_replay(spark, small, run_dir):
    _, feed = small
    want_totals, want_days = replay(spark, feed)
    got = sorted(deliveries.streaming_running_kpis(spark, feed, f"{run_dir}/k").collect(),
                 key=lambda r: (r.landed_at, r.source_file))
    assert [(r.source_file, r.landed_at, r.rows, r.orders, r.customers, r.gross_revenue) for r in got] == \
        [t[:5] + (t[6],) for t in want_totals]
    assert all(abs(r.items - t[5]) < 1e-6 for r, t in zip(got, want_totals))
    days = {r.order_day: (r.rows, r.gross_revenue, r.late_dropped)
            for r in deliveries.streaming_daily_revenue_watermark(spark, feed, f"{run_dir}/w").collect()}
    expect = {d: (v[0], v[1].quantize(Decimal("0.01"), ROUND_HALF_UP), v[2]) for d, v in want_days.items() if v[0] > 0}
    assert days == expect


def test_replayed_upsert_restores_buckets_lost_in_a_stop(spark, data_dir, run_dir):
    feed = tables.sales_feed(spark, str(data_dir / "sf0.001"))
    state = lambda: spark.read.parquet(f"{run_dir}/state").select("order_id", "order_date", "_bucket")
    deliveries.upsert_orders(spark, run_dir, feed, 0, buckets=4)
    whole = sorted(map(tuple, state().collect()))
    left = spark.createDataFrame(spark.read.parquet(f"{run_dir}/state").where("_bucket > 1").collect(),
                                 spark.read.parquet(f"{run_dir}/state").schema)
    left.write.mode("overwrite").partitionBy("_bucket").parquet(f"{run_dir}/state")
    assert len(state().collect()) < len(whole)
    deliveries.upsert_orders(spark, run_dir, feed.limit(0), 0, buckets=4)
    assert sorted(map(tuple, state().collect())) == whole


def test_large_feeds_are_dealt_into_waves_without_a_shuffle(spark, data_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # any table counts as large
    try:
        rows = deliveries.in_waves(tables.sales_feed(spark, str(data_dir / "sf0.001")), 3)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r[0] for r in rows.select("_wave").distinct().collect()} == {1, 2, 3}
    finally:
        spark.conf.set(threshold, before)


def test_first_occurrences_carry_only_the_columns_asked_for(small, spark, run_dir):
    _, feed = small
    new = deliveries.first_occurrences(deliveries.BatchState(spark, run_dir), feed, 0, ["order_id"])
    assert set(new.columns) == {"_month", "_key", "source_file", "landed_at", "order_id"}
    assert new.count() == cleaning.clean_sales(feed).count()


def test_clean_stream_remembers_keys_instead_of_rows(small, spark, run_dir):
    _, feed = small
    deliveries.streaming_clean_silver(spark, feed, run_dir, waves=1)
    assert spark.read.format("statestore").load(f"{run_dir}/checkpoint").select("key.*").columns == ["_key"]


def test_upsert_compares_new_and_stored_orders_in_one_pass(small, spark, run_dir, monkeypatch):
    _, feed = small
    deliveries.upsert_orders(spark, run_dir, feed, 0, buckets=4)
    passes, first_per_key = [], versions.first_per_key
    monkeypatch.setattr(versions, "first_per_key", lambda *args: passes.append(args) or first_per_key(*args))
    deliveries.upsert_orders(spark, run_dir, feed, 1, buckets=4)
    assert len(passes) == 1
