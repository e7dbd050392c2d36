"""The stored star schema and its incremental, idempotent load.

A warehouse is a folder of Parquet tables, optionally on top of a read-only seed
folder that holds the tables an earlier system left behind. Every load writes its
rows into a partition of its own (`load_id=<id>`) with dynamic partition overwrite,
dimensions before the fact, having recorded its start in `load_starts`, and records
itself in `load_log` last. A load that
stopped part way is rerun with the same id: it compares against the tables without
its own partition, so it recomputes exactly the same rows and ids and replaces
whatever it had half written. Until then no other load may run, as its ids would clash
with those half written. A load already in the log appends nothing.

Readers see finished loads only, and can go back: the log numbers the loads, and every
replacement of a relation says after which load it was made, so `as_of` reads a relation
as any earlier load left it. A load that takes several deliveries marks its rows with the
delivery that brought them, so that the state between two deliveries can be read too.

Few corrected rows don't cost a relation written anew. Its keys hash into slices, and a
revision writes only the slices that it touches, as a layer over what was there before.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.operators import dimensions, facts, quality, versions
from ledgerlake.sources import tables
from ledgerlake.sources.order_index import OrderIndex
from ledgerlake.sources.paths import path_exists

log = logging.getLogger(__name__)

LOAD_COLUMN = "load_id"
LOAD_LOG = "load_log"
LOAD_STARTS = "load_starts"
LOAD_DELIVERIES = "load_deliveries"
LOAD_DELIVERIES_SCHEMA = schemas.schema("source_file string, landed_at timestamp_ntz, number int, load_id string")
LOAD_LOG_SCHEMA = schemas.schema("load_id string, finished_at timestamp_ntz, fact_rows bigint, load_number bigint")
REPLACEMENTS = "replacements"
# Without renewed slices, a replacement holds the whole relation.
REPLACEMENTS_SCHEMA = "relation string, number int, folder string, after_load bigint, slices bigint, renewed array<bigint>"
# Ends the folder name of what a replacement changed.
CHANGES = "_changes"
# Marks the rows of replacements where others have the load that brought them.
REPLACED = "replaced"
# Marks rows with their delivery's number within the load.
DELIVERY = "delivery"
SLICE_ROWS = 1_000_000
# A relation of so many layers is written whole by its next revision.
MOST_LAYERS = 8


class LoadRejected(RuntimeError):
    """A load found key violations in its rows, or another load unfinished; nothing was written."""


@dataclass(frozen=True)
class Layer:
    """A folder of a relation's rows. If it renews slices, it takes their place in all earlier layers."""

    number: int
    folder: str
    slices: int | None = None
    renewed: tuple[int, ...] = ()


def _slice(name: str, slices: int) -> str:
    """SQL for the slice that a row of a relation belongs to, by its key."""
    return f"pmod(xxhash64({schemas.PRIMARY_KEYS[name]}), {slices})"


def _in_slices(name: str, slices: int, numbers: Iterable[int]) -> Column:
    return F.expr(f"{_slice(name, slices)} IN ({', '.join(map(str, numbers))})")


def _not_renewed(name: str, rows: DataFrame, later: list[Layer]) -> DataFrame:
    """The rows of a layer that no later one replaces."""
    for layer in later:
        rows = rows.where(~_in_slices(name, layer.slices, layer.renewed))
    return rows


class Warehouse:
    """Handle on a warehouse folder (and an optional read-only seed folder)."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, slice_rows: int = SLICE_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.slice_rows = slice_rows

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _layers(self, name: str, as_of: int | None = None) -> list[Layer]:
        """What a relation consists of (before the load numbered `as_of` finished): its last whole
        content, then the layers that renewed slices of it."""
        layers = [Layer(0, name)]
        if not path_exists(self.spark, self.path(REPLACEMENTS)):
            return layers
        made = self.spark.read.schema(REPLACEMENTS_SCHEMA).parquet(self.path(REPLACEMENTS)).where(F.col("relation") == name)
        if as_of is not None:
            made = made.where(F.coalesce("after_load", F.lit(0)) < as_of)
        for r in made.orderBy("number").collect():  # one per replacement
            layer = Layer(r["number"], r["folder"], r["slices"], tuple(r["renewed"] or ()))
            layers = [*layers, layer] if layer.renewed else [layer]
        return layers

    def generation(self, name: str) -> int:
        """Changes when a relation gets whole new content, and not when slices are renewed."""
        return self._layers(name)[0].number

    def replace(self, name: str, rows: DataFrame, changes: DataFrame | None = None,
                slices: int | None = None, renewed: list[int] | None = None) -> None:
        """Give a relation (or its `renewed` ones of so many `slices`) new content, which later loads add to.
        It is recorded after it is written, so a stop leaves the old content in force. The old files stay.

        `changes` are the rows that came (`sign` 1) and went (-1), for those who follow the relation."""
        folder = f"{name}_{uuid.uuid4().hex}"
        if changes is not None:
            changes.select(*schemas.TABLES[name].fieldNames(), F.col("sign").cast("int")).write.parquet(self.path(folder + CHANGES))
        if not rows.isEmpty():
            (rows.select(*schemas.TABLES[name].fieldNames(), F.lit(REPLACED).alias(LOAD_COLUMN))
             .write.partitionBy(LOAD_COLUMN).parquet(self.path(folder)))
        made = (name, self._layers(name)[-1].number + 1, folder, self.last_load(), slices, renewed)
        self.spark.createDataFrame([made], REPLACEMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(REPLACEMENTS))

    def revise(self, name: str, new: DataFrame) -> None:
        """Put `new` rows in the place of the stored rows with their keys, which must not change.

        Only slices that hold such a key are written; repeated rows in them become one. If that is at least
        half of all, or layers have piled up, the relation is written whole. Without new rows nothing is."""
        key = schemas.PRIMARY_KEYS[name]
        stored = self.read(name)
        slices = max(1, -(-stored.count() // self.slice_rows))
        touched = sorted(r[0] for r in new.select(F.expr(_slice(name, slices))).distinct().collect())  # one number per slice
        if not touched:
            return
        whole = 2 * len(touched) >= slices or len(self._layers(name)) >= MOST_LAYERS
        held = (stored if whole else stored.where(_in_slices(name, slices, touched))).distinct()
        rows = held.join(new.select(key), key, "left_anti").unionByName(new)
        gone = held.join(new.select(key), key, "left_semi").withColumn("sign", F.lit(-1))
        changes = gone.unionByName(new.withColumn("sign", F.lit(1)))
        self.replace(name, rows, changes, *(() if whole else (slices, touched)))

    def _appended(self, name: str, schema: StructType, as_of: int | None = None, as_written: bool = False) -> DataFrame | None:
        """The rows that loads and replacements wrote, without those renewed since (or with them, `as_written`)."""
        with_load = StructType([*schema.fields, StructField(DELIVERY, IntegerType()), StructField(LOAD_COLUMN, StringType())])
        layers, parts = self._layers(name, as_of), []
        for place, layer in enumerate(layers, 1):
            if path_exists(self.spark, self.path(layer.folder)):
                rows = self.spark.read.schema(with_load).parquet(self.path(layer.folder))
                parts.append(rows if as_written else _not_renewed(name, rows, layers[place:]))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def finished(self, rows: DataFrame) -> DataFrame:
        """Rows with a load_id, without those of a load that began and hasn't finished."""
        if not path_exists(self.spark, self.path(LOAD_STARTS)):
            return rows
        starts = self.spark.read.schema("load_id string").parquet(self.path(LOAD_STARTS)).distinct()
        return rows.join(F.broadcast(starts.join(self.loads(), LOAD_COLUMN, "left_anti")), LOAD_COLUMN, "left_anti")  # one load at most

    def read(self, name: str, exclude_load: str | None = None, as_of: str | None = None, delivery: int | None = None) -> DataFrame:
        """A relation: the seed table plus the rows of every finished load (but the excluded one).

        With `as_of` it is read as that load left it; with `delivery` too, as the load's
        delivery of that number did."""
        schema = schemas.TABLES[name]
        number = None
        if as_of is not None:
            number = self.loads().where(F.col(LOAD_COLUMN) == as_of).agg(F.max("load_number")).first()[0]
            if number is None:
                raise ValueError(f"no finished load {as_of}")
        parts = []
        first, *later = self._layers(name, number)
        if self.seed and first.number == 0:
            parts.append(_not_renewed(name, tables.stored_table(self.spark, self.seed, name), later))
        appended = self._appended(name, schema, number)
        if appended is not None:
            # A load excludes itself when it reads, and no other one can be unfinished then.
            appended = self.finished(appended) if exclude_load is None else appended.where(F.col(LOAD_COLUMN) != exclude_load)
            if number is not None:
                later = self.loads().where(F.col("load_number") > number).select(LOAD_COLUMN)
                appended = appended.join(F.broadcast(later), LOAD_COLUMN, "left_anti")  # one row per load
            if delivery is not None:
                appended = appended.where((F.col(LOAD_COLUMN) != as_of) | (F.coalesce(DELIVERY, F.lit(0)) <= delivery))
            parts.append(appended.select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def orders(self) -> DataFrame:
        """The distinct rows of the fact. A load appends each order once and none that is stored, so
        only the rows of the seed and of replacements are compared with each other."""
        first, *later = self._layers("fact_order")
        loaded = self.rows_by_delivery("fact_order")
        older = loaded.where(F.col(LOAD_COLUMN) == REPLACED).select(*schemas.FACT_COLUMNS)
        if self.seed and first.number == 0:
            older = older.unionByName(_not_renewed("fact_order", tables.stored_table(self.spark, self.seed, "fact_order"), later))
        return older.distinct().unionByName(loaded.where(F.col(LOAD_COLUMN) != REPLACED).select(*schemas.FACT_COLUMNS))

    def read_load(self, name: str, load_id: str) -> DataFrame:
        """The rows one load wrote into a relation."""
        appended = self._appended(name, schemas.TABLES[name], as_written=True)
        if appended is None:
            return self.spark.createDataFrame([], schemas.TABLES[name])
        return appended.where(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN, DELIVERY)

    def read_loads(self, name: str, load_ids: list[str]) -> DataFrame:
        """The rows some loads wrote into a relation."""
        appended = self._appended(name, schemas.TABLES[name], as_written=True)
        if appended is None:
            return self.spark.createDataFrame([], schemas.TABLES[name])
        return appended.where(F.col(LOAD_COLUMN).isin(*load_ids)).drop(LOAD_COLUMN, DELIVERY)

    def fact_sources(self) -> dict[str, Callable[[], DataFrame]]:
        """What changed the fact, in no order: each finished load and each replacement by name, with
        a function that reads its rows and their `sign` (1 came, -1 went)."""
        schema = schemas.TABLES["fact_order"]

        def loaded(load_id: str, number: int) -> DataFrame:
            rows = self._appended("fact_order", schema, number)
            rows = rows.where(F.col(LOAD_COLUMN) == load_id) if rows is not None else self.spark.createDataFrame([], schema)
            return rows.select(*schemas.FACT_COLUMNS, F.lit(1).alias("sign"))

        def changed(folder: str) -> DataFrame:
            if not path_exists(self.spark, self.path(folder + CHANGES)):
                raise ValueError(f"{folder} doesn't say what it changed; sum the fact up anew")
            return self.spark.read.parquet(self.path(folder + CHANGES))

        sources = {r["load_id"]: partial(loaded, r["load_id"], r["load_number"]) for r in self.loads().collect()}
        if path_exists(self.spark, self.path(REPLACEMENTS)):
            made = self.spark.read.schema(REPLACEMENTS_SCHEMA).parquet(self.path(REPLACEMENTS)).where("relation = 'fact_order'")
            sources |= {r["folder"]: partial(changed, r["folder"]) for r in made.collect()}
        return sources

    def rows_by_delivery(self, name: str) -> DataFrame:
        """The rows that finished loads added, with the load and the delivery that brought them."""
        appended = self._appended(name, schemas.TABLES[name])
        if appended is None:
            return self.spark.createDataFrame([], schemas.TABLES[name]).withColumns({DELIVERY: F.lit(0), LOAD_COLUMN: F.lit("")})
        return self.finished(appended)

    def not_stored(self, orders: DataFrame, load_id: str) -> DataFrame:
        """The rows of `orders` that the fact doesn't hold yet, seen from a load.

        The first load compares them with the fact itself. From the second on an index of the stored
        ids pays: it is made once for each content of the fact, and each load adds its own ids."""
        loads = [r[LOAD_COLUMN] for r in self.loads().collect()]  # one per load
        if not loads:
            return orders.join(self.read("fact_order", exclude_load=load_id).select("order_id"), "order_id", "left_anti").select(*orders.columns)
        index = OrderIndex(self.spark, self.path(f"order_index_{self.generation('fact_order')}"))
        covered = index.covered()
        missing = [load for load in loads if load not in (covered or ())]
        if missing:
            index.add(self.read("fact_order", exclude_load=load_id) if covered is None else self.read_loads("fact_order", missing), missing)
        return index.not_held(orders)

    def write_load(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Replace one load's partition of a relation and leave all others alone."""
        if rows.isEmpty():
            return  # Spark would store an empty file outside every partition
        marks = [DELIVERY] if DELIVERY in rows.columns else []
        (rows.select(*schemas.TABLES[name].fieldNames(), *marks, F.lit(load_id).alias(LOAD_COLUMN))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_COLUMN).parquet(self.path(self._layers(name)[-1].folder)))

    def loads(self) -> DataFrame:
        """The finished loads."""
        if not path_exists(self.spark, self.path(LOAD_LOG)):
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.path(LOAD_LOG))

    def last_load(self) -> int:
        """The number of the load that finished last, 0 before the first."""
        return self.loads().agg(F.coalesce(F.max("load_number"), F.count(F.lit(1)))).first()[0]

    def is_loaded(self, load_id: str) -> bool:
        return self.loads().where(F.col("load_id") == load_id).limit(1).count() > 0

    def unfinished(self) -> list[str]:
        """Loads that began to write and never finished: at most one, as others wait for it."""
        if not path_exists(self.spark, self.path(LOAD_STARTS)):
            return []
        starts = self.spark.read.schema("load_id string").parquet(self.path(LOAD_STARTS))
        return [r[0] for r in starts.distinct().join(self.loads(), LOAD_COLUMN, "left_anti").limit(2).collect()]

    def require_finished_loads(self, but: str | None = None) -> None:
        """Refuse to go on while a load (other than `but`) is unfinished."""
        waiting = [load for load in self.unfinished() if load != but]
        if waiting:
            raise LoadRejected(f"load {waiting[0]} is unfinished; run it again first")

    def deliveries(self) -> DataFrame:
        """The deliveries that loads took on, numbered within their load in landing order."""
        if not path_exists(self.spark, self.path(LOAD_DELIVERIES)):
            return self.spark.createDataFrame([], LOAD_DELIVERIES_SCHEMA)
        return self.spark.read.schema(LOAD_DELIVERIES_SCHEMA).parquet(self.path(LOAD_DELIVERIES))

    def record_deliveries(self, load_id: str, deliveries: DataFrame) -> None:
        (deliveries.select("source_file", "landed_at", "number", F.lit(load_id).alias(LOAD_COLUMN))
         .write.mode("append").partitionBy(LOAD_COLUMN).parquet(self.path(LOAD_DELIVERIES)))

    def record_start(self, load_id: str) -> None:
        self.spark.createDataFrame([(load_id,)], "load_id string").coalesce(1) \
            .write.mode("append").parquet(self.path(LOAD_STARTS))

    def record_loads(self, finished: DataFrame) -> None:
        """Append a (load_id, fact_rows) row to the load log with the finishing time and the next number."""
        (finished.select("load_id", F.localtimestamp().alias("finished_at"), F.col("fact_rows").cast("bigint"),
                         F.lit(self.last_load() + 1).cast("bigint").alias("load_number"))
         .write.mode("append").parquet(self.path(LOAD_LOG)))


@dataclass
class LoadPlan:
    """The rows one load appends to each relation, computed against the stored state."""

    base: DataFrame
    new_rows: dict[str, DataFrame] = field(default_factory=dict)


def plan_load(wh: Warehouse, base: DataFrame, load_id: str) -> LoadPlan:
    """New dimension members, then fact rows whose order is not yet stored."""
    stored = {name: wh.read(name, exclude_load=load_id) for name in schemas.DIMENSIONS}
    new_customers = dimensions.dim_customer_load(base, stored["dim_customer"])
    new_products = dimensions.dim_product_load(base, stored["dim_product"])
    new_reps = dimensions.dim_representative_load(base, stored["dim_representative"])
    new_days = dimensions.dim_time_load(base, stored["dim_time"])
    fact = facts.fact_order_build(
        base,
        products=stored["dim_product"].unionByName(new_products),
        reps=stored["dim_representative"].unionByName(new_reps),
        calendar=stored["dim_time"].unionByName(new_days),
    )
    return LoadPlan(base, {
        "dim_customer": new_customers, "dim_product": new_products,
        "dim_representative": new_reps, "dim_time": new_days, "fact_order": wh.not_stored(fact, load_id),
    })


def verify_load(wh: Warehouse, plan: LoadPlan, load_id: str) -> None:
    """Stop before writing when a new primary key is NULL or repeated, a new unique key
    repeats, or a new fact key points at no dimension member."""
    violations = quality.batch_key_violations(plan.new_rows)
    found = violations.limit(20).collect()
    if found:
        raise LoadRejected(f"load {load_id}: key violations {[r.asDict() for r in found]}")
    dims = {name: wh.read(name, exclude_load=load_id).unionByName(plan.new_rows[name])
            for name in schemas.DIMENSIONS}
    orphans = quality.check_foreign_keys(plan.new_rows["fact_order"], dims).limit(20).collect()
    if orphans:
        raise LoadRejected(f"load {load_id}: fact keys without a member {[r.asDict() for r in orphans]}")


def build_warehouse(wh: Warehouse, silver: DataFrame, load_id: str,
                    stop_after: int | None = None) -> DataFrame:
    """Load a silver table into the warehouse as load `load_id` and return the fact rows
    it appended. Dimensions are written before the fact; rerunning the same load id
    appends nothing. `stop_after` ends the load after that many table writes and half of
    the next one, as a crash would (used to exercise restarts)."""
    if wh.is_loaded(load_id):
        log.info("load %s already finished; nothing to do", load_id)
        return wh.spark.createDataFrame([], schemas.FACT_ORDER)
    wh.require_finished_loads(but=load_id)
    return write_new_rows(wh, versions.latest_order_versions(silver), load_id, plan_load, stop_after)


def write_new_rows(wh: Warehouse, base: DataFrame, load_id: str, planned: Callable[[Warehouse, DataFrame, str], LoadPlan],
                   stop_after: int | None = None, write_first: Callable[[], None] | None = None) -> DataFrame:
    """Plan what the base rows add, check its keys, write it and record the load; returns
    the fact rows appended. `write_first` may write what else belongs to the load."""
    base = base.persist()
    plan = None
    try:
        plan = planned(wh, base, load_id)
        for rows in plan.new_rows.values():
            rows.persist()
        verify_load(wh, plan, load_id)
        wh.record_start(load_id)
        if write_first is not None:
            write_first()
        order = ["dim_customer", "dim_product", "dim_representative", "dim_time", "fact_order"]
        for written, name in enumerate(order):
            if stop_after is not None and written >= stop_after:
                half = F.pmod(F.xxhash64(schemas.TABLES[name].fieldNames()[0]), F.lit(2)) == 0
                wh.write_load(name, plan.new_rows[name].where(half), load_id)
                raise InterruptedError(f"load {load_id} stopped after {written} writes")
            wh.write_load(name, plan.new_rows[name], load_id)
        if stop_after is not None and stop_after >= len(order):
            raise InterruptedError(f"load {load_id} stopped before it was recorded")
        appended = wh.read_load("fact_order", load_id)
        wh.record_loads(appended.groupBy().agg(F.count(F.lit(1)).alias("fact_rows"))
                        .withColumn("load_id", F.lit(load_id)))
        return appended
    finally:
        for rows in plan.new_rows.values() if plan is not None else []:
            rows.unpersist()
        base.unpersist()
