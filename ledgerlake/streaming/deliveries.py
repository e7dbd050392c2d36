"""Structured Streaming over delivered export files.

Deliveries arrive as Parquet files in a landing folder; a streaming query reads the
folder with a declared schema, and its checkpoint records which files it has
processed, so a restart neither loses nor repeats a delivery. A micro-batch may hold
several deliveries; stateful jobs order them by (landed_at, source_file) inside the
batch, so the result does not depend on how arrivals are cut into micro-batches.

State that Spark's own operators cannot express (first occurrence across deliveries,
a per-delivery watermark with counts of late rows, upserts) lives in tables next to
the checkpoint, written by `foreachBatch` into one partition per micro-batch with
dynamic partition overwrite: a replayed micro-batch replaces its own output instead
of adding to it, and reads its state without it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.functions import money
from ledgerlake.functions.text import row_key
from ledgerlake.operators import cleaning, versions
from ledgerlake.sources.bronze import RawZone
from ledgerlake.sources.paths import path_exists

BATCH = "batch_id"
KEPT_SCHEMA = schemas.schema("_month string, _key binary")
DELIVERY = ["landed_at", "source_file"]


def in_waves(feed: DataFrame, waves: int) -> DataFrame:
    """The feed with the `_wave` of each row's delivery, counted in landing order."""
    deliveries = feed.select(*DELIVERY).distinct()
    w = Window.orderBy(*DELIVERY)
    numbered = deliveries.withColumn("_wave", F.ceil(F.percent_rank().over(w) * waves).cast("int"))
    numbered = numbered.withColumn("_wave", F.greatest(F.col("_wave"), F.lit(1)))
    return feed.join(F.broadcast(numbered), DELIVERY)  # one row per delivery, so the feed isn't shuffled


def replay_into(feed: DataFrame, landing: str, waves: int) -> list[Callable[[], None]]:
    """Steps that write the feed's deliveries into `landing` in landing order, in
    `waves` groups, as files would arrive; run the stream after each step."""
    rows = in_waves(feed, waves)

    def step(wave: int) -> Callable[[], None]:
        def write() -> None:
            rows.where(F.col("_wave") == wave).drop("_wave").write.mode("append").parquet(landing)
        return write
    return [step(i) for i in range(1, waves + 1)]


def read_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as a stream of raw rows."""
    return spark.readStream.schema(schemas.RAW_SCHEMA).parquet(landing)


def run_until_idle(query_factory: Callable[[], object]) -> None:
    """Start the query on everything that has arrived, and stop when it is processed
    (a restart from the checkpoint each time)."""
    query = query_factory()
    query.awaitTermination()


class BatchState:
    """Tables of one stateful stream, each partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema, before: int | None = None) -> DataFrame:
        """A state table, optionally only the batches before `before`."""
        full = StructType(schema.fields + [StructField(BATCH, LongType())])
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.path(name))
        return df.where(F.col(BATCH) < before) if before is not None else df

    def write(self, name: str, df: DataFrame, batch_id: int, *within: str) -> None:
        """Replace a micro-batch's part of a table, itself cut by the columns `within`."""
        (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH, *within).parquet(self.path(name)))


def cleaned(raw: DataFrame) -> DataFrame:
    """Rows cleaned as in the batch job (repeats not yet removed), delivery kept."""
    return raw.select(*DELIVERY, *[c.alias(n) for c, n in zip(cleaning._typed_columns(), schemas.FEED_COLUMNS)]
                      ).filter(cleaning.silver_filter())


def first_occurrences(state: BatchState, raw: DataFrame, batch_id: int, columns: list[str]) -> DataFrame:
    """The `columns` of this micro-batch's cleaned rows that repeat no row kept before, each once,
    with the first delivery carrying it; records them as kept. Rows meet by key, so their other
    columns aren't shuffled.

    Kept keys are stored by order month, as equal rows share it: a micro-batch reads back
    only the months that it has orders of."""
    rows = cleaned(raw).select(*DELIVERY, *columns, F.unhex(row_key(*schemas.FEED_COLUMNS)).alias("_key"), F.date_format("order_date", "yyyy-MM").alias("_month"))
    first = (rows.groupBy("_month", "_key").agg(F.min(F.struct(*DELIVERY, *columns)).alias("r"))
             .select("_month", "_key", "r.*")).persist()
    months = [r["_month"] for r in first.select("_month").distinct().collect()]
    kept_before = state.read("kept", KEPT_SCHEMA, before=batch_id).where(F.col("_month").isin(*months)).drop(BATCH)
    new = first.join(kept_before, ["_month", "_key"], "left_anti").persist()
    state.write("kept", new.select("_month", "_key"), batch_id, "_month")
    first.unpersist()
    return new


def streaming_ingest(spark: SparkSession, feed: DataFrame, landed: DataFrame, root: str, waves: int = 3) -> DataFrame:
    """Land deliveries continuously: each file name once (the registry and the rows are
    the raw zone's), surviving restarts; returns the raw zone's rows."""
    zone = RawZone(spark, f"{root}/raw", seed_registry=landed)

    def land(batch: DataFrame, batch_id: int) -> None:
        zone.land(batch)

    for arrive in replay_into(feed, f"{root}/landing", waves):
        arrive()
        run_until_idle(lambda: read_deliveries(spark, f"{root}/landing").writeStream
                       .foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint")
                       .trigger(availableNow=True).start())
    return zone.rows()


def streaming_clean_silver(spark: SparkSession, feed: DataFrame, root: str, waves: int = 3) -> DataFrame:
    """Clean arriving rows and append each distinct cleaned row once to the silver table
    (Spark's streaming de-duplication keeps the seen rows' keys in its state store)."""
    for arrive in replay_into(feed, f"{root}/landing", waves):
        arrive()
        run_until_idle(lambda: cleaned(read_deliveries(spark, f"{root}/landing"))
                       .select(*schemas.FEED_COLUMNS, F.unhex(row_key(*schemas.FEED_COLUMNS)).alias("_key")).dropDuplicates(["_key"]).drop("_key")
                       .writeStream.format("parquet").option("path", f"{root}/silver")
                       .option("checkpointLocation", f"{root}/checkpoint")
                       .trigger(availableNow=True).start())
    return spark.read.schema(schemas.SILVER_SCHEMA).parquet(f"{root}/silver")


def _with_bucket() -> StructType:
    return StructType(schemas.SILVER_SCHEMA.fields + [StructField("_bucket", IntegerType())])


def upsert_orders(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, buckets: int = 64) -> None:
    """Merge a micro-batch's best row per order with the stored one for that order, and
    replace the state table's hash buckets that the batch touches.

    The merged buckets are stored before the state is touched. A replayed micro-batch uses
    them again, since a stop may have left the state without some of its buckets."""
    state, merged = f"{root}/state", f"{root}/merged/{batch_id}"
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
        rows = cleaned(batch).drop(*DELIVERY).withColumn("_bucket", bucket)
        if path_exists(spark, state):
            touched = [r["_bucket"] for r in rows.select("_bucket").distinct().collect()]  # at most `buckets` numbers
            rows = rows.unionByName(spark.read.schema(_with_bucket()).parquet(state).where(F.col("_bucket").isin(*touched)))
        # Stored and new rows are compared in one pass, so each is shuffled once at most.
        versions.latest_order_versions(rows).write.mode("overwrite").parquet(merged)
    (spark.read.schema(_with_bucket()).parquet(merged)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(state))


def streaming_latest_order_state(spark: SparkSession, feed: DataFrame, root: str, waves: int = 3,
                                 buckets: int = 64) -> DataFrame:
    """Keep the newest version of every order as rows arrive (an upsert by order_id)."""
    for arrive in replay_into(feed, f"{root}/landing", waves):
        arrive()
        run_until_idle(lambda: read_deliveries(spark, f"{root}/landing").writeStream
                       .foreachBatch(lambda batch, batch_id: upsert_orders(spark, root, batch, batch_id, buckets))
                       .option("checkpointLocation", f"{root}/checkpoint")
                       .trigger(availableNow=True).start())
    return spark.read.schema(schemas.SILVER_SCHEMA).parquet(f"{root}/state").select(*schemas.FEED_COLUMNS)


def streaming_running_kpis(spark: SparkSession, feed: DataFrame, root: str, waves: int = 3) -> DataFrame:
    """After each delivery: kept rows, distinct orders and customers, items and gross
    revenue so far, as a live dashboard shows them."""
    state = BatchState(spark, f"{root}/state")
    seen_schema = schemas.schema("entity string, id string")
    totals_schema = schemas.schema(
        "source_file string, landed_at timestamp_ntz, rows bigint, orders bigint, customers bigint, "
        "items double, gross decimal(38,8)")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = first_occurrences(state, batch, batch_id, ["order_id", "customer_id", "quantity", "unit_price"])
        ids = new.select(F.explode(F.array(
            F.struct(F.lit("order").alias("entity"), F.col("order_id").cast("string").alias("id"), *[F.col(c) for c in DELIVERY]),
            F.struct(F.lit("customer").alias("entity"), F.col("customer_id").alias("id"), *[F.col(c) for c in DELIVERY]))).alias("s")
        ).select("s.*")
        first_ids = (ids.groupBy("entity", "id").agg(F.min(F.struct(*DELIVERY)).alias("d"))
                     .join(state.read("seen", seen_schema, before=batch_id).drop(BATCH), ["entity", "id"], "left_anti")
                     .select("entity", "id", "d.*"))
        state.write("seen", first_ids.select("entity", "id"), batch_id)
        per_row = new.groupBy(*DELIVERY).agg(
            F.count(F.lit(1)).alias("d_rows"), F.sum("quantity").alias("d_items"),
            F.sum(money.line_revenue(F.col("quantity"), F.col("unit_price"))).alias("d_gross"))
        per_id = first_ids.groupBy(*DELIVERY).agg(
            F.count(F.when(F.col("entity") == "order", 1)).alias("d_orders"),
            F.count(F.when(F.col("entity") == "customer", 1)).alias("d_customers"))
        prior = state.read("totals", totals_schema, before=batch_id)
        last = prior.orderBy(F.col(BATCH).desc(), F.col("landed_at").desc(), F.col("source_file").desc()).limit(1)
        base = {c: F.coalesce(last.select(c).scalar(), F.lit(0)) for c in ("rows", "orders", "customers", "items", "gross")}
        run = Window.orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, 0)
        deliveries = batch.select(*DELIVERY).distinct()
        totals = (deliveries.join(per_row, DELIVERY, "left").join(per_id, DELIVERY, "left")
                  .select(*DELIVERY,
                          (base["rows"] + F.sum(F.coalesce("d_rows", F.lit(0))).over(run)).cast("bigint").alias("rows"),
                          (base["orders"] + F.sum(F.coalesce("d_orders", F.lit(0))).over(run)).cast("bigint").alias("orders"),
                          (base["customers"] + F.sum(F.coalesce("d_customers", F.lit(0))).over(run)).cast("bigint").alias("customers"),
                          (base["items"] + F.sum(F.coalesce("d_items", F.lit(0.0))).over(run)).cast("double").alias("items"),
                          (base["gross"] + F.sum(F.coalesce("d_gross", F.lit(0))).over(run)).cast("decimal(38,8)").alias("gross")))
        state.write("totals", totals.select(*totals_schema.fieldNames()), batch_id)
        new.unpersist()

    for arrive in replay_into(feed, f"{root}/landing", waves):
        arrive()
        run_until_idle(lambda: read_deliveries(spark, f"{root}/landing").writeStream
                       .foreachBatch(update).option("checkpointLocation", f"{root}/checkpoint")
                       .trigger(availableNow=True).start())
    out = state.read("totals", totals_schema)
    return out.select("source_file", "landed_at", "rows", "orders", "customers", "items",
                      money.round_total(F.col("gross")).alias("gross_revenue"))


def streaming_daily_revenue_watermark(spark: SparkSession, feed: DataFrame, root: str, waves: int = 3,
                                      delay_days: int = 7) -> DataFrame:
    """Gross revenue per order day, admitting a row only when its order date is at most
    `delay_days` behind the newest order date kept from earlier deliveries; rows behind
    that watermark are counted as late instead."""
    state = BatchState(spark, f"{root}/state")
    day_schema = schemas.schema("order_day date, rows bigint, gross decimal(38,8), late bigint, newest timestamp_ntz")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = first_occurrences(state, batch, batch_id, ["order_date", "quantity", "unit_price"])
        newest_before = state.read("days", day_schema, before=batch_id).select(F.max("newest")).scalar()
        per_delivery = new.groupBy(*DELIVERY).agg(F.max("order_date").alias("_newest"))
        earlier = Window.orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
        marks = per_delivery.select(*DELIVERY, F.greatest(F.max("_newest").over(earlier), newest_before).alias("_seen"))
        rows = new.join(F.broadcast(marks), DELIVERY).withColumn(  # one row per delivery
            "_admitted", F.col("_seen").isNull() | (F.col("order_date") >= F.col("_seen") - F.expr(f"INTERVAL {delay_days} DAYS")))
        line = money.line_revenue(F.col("quantity"), F.col("unit_price"))
        days = rows.groupBy(F.to_date("order_date").alias("order_day")).agg(
            F.count(F.when(F.col("_admitted"), 1)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_admitted"), line)), F.lit(0)).cast("decimal(38,8)").alias("gross"),
            F.count(F.when(~F.col("_admitted"), 1)).alias("late"),
            F.max("order_date").alias("newest"))
        state.write("days", days, batch_id)
        new.unpersist()

    for arrive in replay_into(feed, f"{root}/landing", waves):
        arrive()
        run_until_idle(lambda: read_deliveries(spark, f"{root}/landing").writeStream
                       .foreachBatch(update).option("checkpointLocation", f"{root}/checkpoint")
                       .trigger(availableNow=True).start())
    days = state.read("days", day_schema).groupBy("order_day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("gross").alias("gross"),
        F.sum("late").cast("bigint").alias("late_dropped"))
    return days.where(F.col("rows") > 0).select(
        "order_day", "rows", money.round_total(F.col("gross")).alias("gross_revenue"), "late_dropped")
