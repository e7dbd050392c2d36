"""The ETL flow: land, clean, load in batches, export, and register views.

Each layer is stored (raw zone, silver table, warehouse, exports), so any stage can be
rerun on its own from the layer before it.
"""

from __future__ import annotations

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import cleaning, dimensions, facts, marts, versions
from ledgerlake.plans.silver import SilverStore
from ledgerlake.plans.warehouse import DELIVERY, LOAD_COLUMN, LoadPlan, LoadRejected, Warehouse, build_warehouse, plan_load, write_new_rows
from ledgerlake.session import new_run_dir
from ledgerlake.sources import layers
from ledgerlake.sources.bronze import RawZone, ingest_bronze
from ledgerlake.sources.feed import read_export_csv

log = logging.getLogger(__name__)

# A step costs some tens of Spark jobs whatever it holds, so steps are cut by rows.
STEP_ROWS = 10_000_000


def clean_to_silver(spark: SparkSession, raw: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Clean raw rows into the silver table at `path` (replacing it), log the row counts
    before and after, and return the stored silver table. As Parquet it is bucketed by order."""
    before, after = Observation("raw_rows"), Observation("silver_rows")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    buckets = layers.buckets_for(raw) if fmt == "parquet" else None
    silver = cleaning.clean_sales(counted, buckets).observe(after, F.count(F.lit(1)).alias("rows"))
    if buckets is None:
        layers.write_silver(silver, path, fmt)
        stored = layers.scan_silver(spark, path, fmt)
    else:
        with layers.bucketed(silver, path, "order_id", buckets) as stored:
            pass
    log.info("cleaning kept %s of %s raw rows", after.get["rows"], before.get["rows"])
    return stored


def _typed_deliveries(feed: DataFrame) -> DataFrame:
    """The typed rows that pass cleaning, with their delivery and repeats."""
    typed = [c.alias(n) for c, n in zip(cleaning._typed_columns(), schemas.FEED_COLUMNS)]
    return feed.select(*schemas.DELIVERY_COLUMNS, *typed).filter(cleaning.silver_filter())


def cleaned_deliveries(feed: DataFrame, path: str) -> DataFrame:
    """The distinct cleaned rows of each delivery with its file and landing time, stored at `path` in
    buckets by order. Without these two columns and repeats, they are the silver table."""
    buckets = layers.buckets_for(feed)
    rows = cleaning.drop_exact_duplicates(_typed_deliveries(feed).repartition(buckets, "order_id"))
    with layers.bucketed(rows, path, "order_id", buckets) as stored:
        return stored


def interrupted_load(wh: Warehouse, silver: DataFrame, load_id: str) -> None:
    """Run a load into two stops, as crashes would: once half way into its fourth table
    write and once after all five but before the load is recorded."""
    for stop_after in (3, 5):
        try:
            build_warehouse(wh, silver, load_id, stop_after=stop_after)
        except InterruptedError as stop:
            log.info("%s", stop)


def load_batches_in_order(wh: Warehouse, feed: DataFrame, at_once: int | None = None, silver: SilverStore | None = None,
                          step_rows: int = STEP_ROWS, cleaned: DataFrame | None = None) -> DataFrame:
    """Load every delivery (source_file, landed_at) as its own batch, in order of
    landed_at then source_file; within a batch the latest version of an order wins,
    across batches the first. Returns every fact row appended.

    Batches of about `step_rows` rows (or `at_once` batches) are written and recorded together before
    the next ones, with the rows and ids that loading them one by one would give. The number of
    steps follows the size of the feed and not the number of its files. The feed is cleaned once and
    stored by these steps, so each step reads its own rows only. A load that stopped is
    finished first, with the deliveries it had taken on, and recorded deliveries are
    skipped: a restart goes on at the first batch not loaded. With `silver`, a load's
    cleaned rows join the silver table too. Who has the feed's `cleaned_deliveries` already may give them."""
    stopped = wh.unfinished()
    if stopped and wh.deliveries().where(F.col(LOAD_COLUMN) == stopped[0]).isEmpty():
        raise LoadRejected(f"load {stopped[0]} is unfinished; run it again first")
    # Deliveries noted for a load that never began to write are free again.
    taken = wh.deliveries().join(wh.loads(), LOAD_COLUMN, "left_semi").unionByName(wh.deliveries().where(F.col(LOAD_COLUMN).isin(*stopped)))
    landing = Window.orderBy("landed_at", "source_file")  # one row per delivery
    before = F.sum("rows").over(landing) - F.col("rows")
    step = F.floor(before / step_rows) if at_once is None else F.floor((F.col("number") - 1) / at_once)
    waiting = (feed.groupBy(*schemas.DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).join(taken, schemas.DELIVERY_COLUMNS, "left_anti")
               .withColumn("number", F.row_number().over(landing)).withColumn("step", F.dense_rank().over(Window.orderBy(step))).drop("rows"))
    resumed = taken.where(F.col(LOAD_COLUMN).isin(*stopped)).select(*schemas.DELIVERY_COLUMNS, "number", F.lit(0).alias("step"))
    deliveries = layers.staged(waiting.unionByName(resumed), "deliveries")
    last = deliveries.agg(F.max("step")).first()[0]
    if last is None:
        return wh.read_loads("fact_order", [])
    if cleaned is None:
        buckets = layers.buckets_for(feed)
        cleaned = _typed_deliveries(feed.join(deliveries, schemas.DELIVERY_COLUMNS, "left_semi")).repartition(buckets, "order_id")
    else:
        buckets = layers.buckets_for(cleaned)
    # One row per delivery: sent to every task, it leaves the rows where they are.
    rows = cleaned.join(F.broadcast(deliveries), schemas.DELIVERY_COLUMNS).select("step", "number", *schemas.FEED_COLUMNS).distinct()
    done = []
    with layers.bucketed(rows, new_run_dir(wh.spark, "cleaned-deliveries"), "order_id", buckets, partition_by="step") as stored:
        for step in range(0 if stopped else 1, last + 1):
            load_id = stopped[0] if step == 0 else f"deliveries-{uuid.uuid4().hex}"
            if step > 0:
                wh.record_deliveries(load_id, deliveries.where(F.col("step") == step))
            batch = stored.where(F.col("step") == step).drop("step")
            write_new_rows(wh, versions.first_per_key(batch, ["number", "order_id"], versions.version_order()), load_id, plan_batches,
                           write_first=partial(silver.add, batch, load_id) if silver else None)
            done.append(load_id)
    return wh.read_loads("fact_order", done)


def plan_batches(wh: Warehouse, base: DataFrame, load_id: str) -> LoadPlan:
    """What numbered batches add to each relation when loaded in order.

    A member or order belongs to the first batch that carries it (for orders, the first
    whose newest version names a representative, since other batches drop it). New
    surrogate ids are numbered by batch and natural key after the stored maximum, which
    equals numbering each batch after the ids of those before it."""
    stored = {name: wh.read(name, exclude_load=load_id) for name in schemas.DIMENSIONS}
    by_first_batch = [F.col("number").asc(), F.col("order_date").asc(), F.col("order_id").asc()]

    def members(key: str, dim: DataFrame) -> DataFrame:
        return versions.first_per_key(base, [key], by_first_batch).join(dim.select(key), key, "left_anti")

    def numbered(values: DataFrame, key: str, id_col: str, dim: DataFrame) -> DataFrame:
        first = (values.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("number").alias("_first"))
                 .join(dim.select(key), key, "left_anti"))
        start = dim.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
        return first.select(key, (start + F.row_number().over(Window.orderBy("_first", key))).cast("bigint").alias(id_col))

    customers = members("customer_id", stored["dim_customer"]).select(*dimensions.customer_columns())
    products = members("product_id", stored["dim_product"]).select("product_id", *schemas.PRODUCT_ATTRIBUTES)
    reps = numbered(base, "sales_rep", "rep_id", stored["dim_representative"]).select("rep_id", "sales_rep")
    days = numbered(base.withColumn("date", F.to_date("order_date")), "date", "time_id", stored["dim_time"])
    days = days.select("time_id", "date", *[v.alias(k) for k, v in dimensions.calendar_parts(F.col("date")).items()])
    orders = wh.not_stored(versions.first_per_key(base.where(F.col("sales_rep").isNotNull()), ["order_id"], [F.col("number").asc()]), load_id)
    fact = facts.fact_order_build(orders, products=stored["dim_product"].unionByName(products),
                                  reps=stored["dim_representative"].unionByName(reps), calendar=stored["dim_time"].unionByName(days),
                                  carry=("number",)).withColumnRenamed("number", DELIVERY)
    return LoadPlan(base, {"dim_customer": customers, "dim_product": products, "dim_representative": reps,
                           "dim_time": days, "fact_order": fact})


def gold_relations(wh: Warehouse, fact_path: str | None = None) -> dict[str, DataFrame]:
    """The seven gold relations: four dimensions, the fact (copies collapsed) and the
    two views. The fact is stored once for all that read it, at `fact_path` if given."""
    path = layers.write_table(wh.orders(), fact_path or f"{new_run_dir(wh.spark, 'gold-fact')}/rows")
    fact = layers.read_table(wh.spark, path, schemas.FACT_ORDER)
    return {
        **{name: wh.read(name) for name in schemas.DIMENSIONS},
        "fact_order": fact,
        "view_kpis_gerais": marts.sales_kpis(fact),
        "view_customer_recurrence": marts.customer_recurrence(fact),
    }


def register_views(spark: SparkSession, wh: Warehouse, silver: DataFrame) -> list[str]:
    """Make the staging view `base_limpa` (the newest order versions of the silver table)
    and the gold relations queryable by name with spark.sql; earlier views are replaced."""
    relations = {"base_limpa": versions.latest_order_versions(silver), **gold_relations(wh)}
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)


# What new and recurring customers bring, asked of the named relations alone.
RECURRENCE_REVENUE_SQL = """
WITH sales AS (SELECT customer_id, sum(net_revenue) AS net_revenue FROM fact_order GROUP BY customer_id),
     staged AS (SELECT customer_id, count(*) AS base_orders FROM base_limpa GROUP BY customer_id)
SELECT r.status_recorrencia,
       count(*) AS customers,
       sum(r.qtd_compras) AS orders,
       cast(sum(s.net_revenue) AS decimal(22,2)) AS net_revenue,
       cast(sum(s.net_revenue) AS double) / nullif(cast(max(k.faturamento_liquido_total) AS double), 0) AS revenue_share,
       coalesce(sum(b.base_orders), 0) AS base_orders
FROM view_customer_recurrence r
JOIN sales s ON s.customer_id = r.customer_id
LEFT JOIN staged b ON b.customer_id = r.customer_id
CROSS JOIN view_kpis_gerais k
GROUP BY r.status_recorrencia
"""


def export_warehouse(wh: Warehouse, out: str) -> DataFrame:
    """Export the gold relations as headed CSV and Parquet (in place of earlier exports)
    and report the rows read back from each CSV export."""
    folder = layers.new_export()
    relations = gold_relations(wh, layers.exported(out, folder, "fact_order", "parquet"))
    layers.export_gold(relations, out, folder=folder, written=["fact_order"])
    counts = [layers.scan_gold(wh.spark, out, name, df.schema, "csv")
              .select(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("rows"))
              .groupBy("relation").agg(F.sum("rows").cast("bigint").alias("rows"))
              for name, df in relations.items()]
    return reduce(DataFrame.unionByName, counts)


def run_pipeline(spark: SparkSession, feed: DataFrame, landed: DataFrame, root: str,
                 seed: str | None = None) -> DataFrame:
    """Land new files, add their cleaned rows to silver, load the warehouse, export the gold
    relations, and return the headline figures of the fact after the run.

    The first run also cleans and loads the rows of files that earlier systems landed. Running it
    again on the same root lands, loads and adds nothing, and new files make a new load. A
    load that an earlier run left unfinished is finished first."""
    wh = Warehouse(spark, f"{root}/warehouse", seed=seed)
    # Files landed by earlier runs are part of the raw zone those runs kept.
    earlier = feed.join(landed.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    _land_and_load(wh, feed, landed, root, earlier)
    export_warehouse(wh, f"{root}/gold").collect()
    return marts.sales_kpis(layers.scan_gold(spark, f"{root}/gold", "fact_order", schemas.FACT_ORDER, "parquet"))


def _land_and_load(wh: Warehouse, feed: DataFrame, landed: DataFrame, root: str, earlier: DataFrame | None = None) -> DataFrame:
    """Finish a stopped load, land new files, and clean and load the rows not loaded yet (with
    the `earlier` ones) as one batch; returns the fact rows appended."""
    zone = RawZone(wh.spark, f"{root}/raw", seed_registry=landed)
    silver = SilverStore(wh, f"{root}/silver")
    zone.land(feed)
    loads = wh.unfinished()
    taken = wh.deliveries().join(wh.loads(), LOAD_COLUMN, "left_semi")
    waiting = zone.landed_by(taken)
    if earlier is not None:
        waiting = waiting.unionByName(earlier.join(taken, schemas.DELIVERY_COLUMNS, "left_anti"))
    new = waiting.select(*schemas.DELIVERY_COLUMNS).distinct().withColumn("number", F.lit(1))
    new = new.join(wh.deliveries().where(F.col(LOAD_COLUMN).isin(*loads)), schemas.DELIVERY_COLUMNS, "left_anti")
    if not new.isEmpty():
        loads.append(f"files-{uuid.uuid4().hex}")
        wh.record_deliveries(loads[-1], new)
    for load_id in loads:
        own = wh.deliveries().where(F.col(LOAD_COLUMN) == load_id)
        cleaned = clean_to_silver(wh.spark, waiting.join(own, schemas.DELIVERY_COLUMNS, "left_semi"), new_run_dir(wh.spark, "cleaned-files"))
        write_new_rows(wh, versions.latest_order_versions(cleaned), load_id, plan_load,
                       write_first=partial(silver.add, cleaned.withColumn("number", F.lit(1)), load_id))
    return wh.read_loads("fact_order", loads)


def load_csv_exports(spark: SparkSession, exports: str, landed: DataFrame, root: str, seed: str | None = None) -> DataFrame:
    """Load a folder of CSV exports: land the files whose names are not in `landed` or
    landed by an earlier run on this root, clean them and load the warehouse in one batch.
    Returns the fact rows appended; a second run on the same folder appends none."""
    return _land_and_load(Warehouse(spark, f"{root}/warehouse", seed=seed), read_export_csv(spark, exports), landed, root)


def load_new_deliveries(wh: Warehouse, zone: RawZone, silver: SilverStore, feed: DataFrame, at_once: int | None = None) -> DataFrame:
    """Land the files that are new, add their cleaned rows to the silver table and load each
    delivery as its own batch. Files landed before are not read again.

    Returns a row per delivery loaded by this run: the rows it brought, those new to silver, the
    orders it added, and the distinct orders and net revenue of the fact as it stood then. That
    state stays readable with `Warehouse.read(..., as_of=load, delivery=number)`."""
    zone.land(feed)
    before = wh.last_load()
    load_batches_in_order(wh, zone.landed_by(wh.deliveries().join(wh.loads(), LOAD_COLUMN, "left_semi")), at_once, silver)
    loads = wh.loads().where(F.col("load_number") > before).select(LOAD_COLUMN, "load_number")
    taken = wh.deliveries().join(loads, LOAD_COLUMN).withColumnRenamed("number", DELIVERY)
    per_delivery = [LOAD_COLUMN, DELIVERY]
    added = wh.rows_by_delivery("fact_order").join(loads, LOAD_COLUMN, "left_semi").groupBy(*per_delivery) \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("revenue"))
    kept = silver.rows_by_delivery().join(loads, LOAD_COLUMN, "left_semi").groupBy(*per_delivery).agg(F.count(F.lit(1)).alias("rows"))
    names = zone.registry().select(F.col("file_name").alias("source_file"), "landed_at", F.col("row_count").alias("feed_rows"))
    now = wh.orders().agg(F.count(F.lit(1)).alias("orders_now"), F.sum("net_revenue").alias("revenue_now"))
    # What later deliveries added isn't part of a delivery's state. One row per delivery.
    later = Window.orderBy(F.col("load_number").desc(), F.col(DELIVERY).desc()).rowsBetween(Window.unboundedPreceding, -1)
    without_later = lambda total, part: F.coalesce(total, F.lit(0)) - F.coalesce(F.sum(part).over(later), F.lit(0))
    return (taken.join(added, per_delivery, "left").join(kept, per_delivery, "left").join(names, schemas.DELIVERY_COLUMNS).crossJoin(now)
            .select(*schemas.DELIVERY_COLUMNS, "feed_rows", F.coalesce("rows", F.lit(0)).cast("bigint").alias("silver_added"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders_added"),
                    without_later("orders_now", "orders").cast("bigint").alias("fact_orders"),
                    without_later("revenue_now", "revenue").cast("decimal(22,2)").alias("net_revenue")))
