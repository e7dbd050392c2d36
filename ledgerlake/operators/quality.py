"""Key checks, reconciliation and audits of the warehouse.

Checks return the violating rows, so an empty result means "passed"; loads call them
before writing and stop on any row. Reconciliations return both figures and a
`passed` flag instead of raising, because cleaning may rightly remove orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import money
from ledgerlake.functions.parse import parse_decimal, parse_integer
from ledgerlake.functions.text import strip
from ledgerlake.operators.cleaning import clean_sales
from ledgerlake.operators.versions import latest_order_versions
from ledgerlake.sources.layers import staged


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_violations(df: DataFrame, table_name: str, key: str, primary: bool) -> DataFrame:
    """Key values that are NULL (primary keys only) or on more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    bad = (F.col(key).isNull() | (F.col("copies") > 1)) if primary else (
        F.col(key).isNotNull() & (F.col("copies") > 1))
    return counts.where(bad).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), "copies")


def check_unique_keys(relations: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Violations of every primary and unique key of the given relations (keyed by
    relation name, e.g. 'fact_order'); `names` maps a relation to the table name to
    report. Exact duplicate rows count as repeats."""
    names = names or {}
    found = []
    for relation, df in relations.items():
        label = names.get(relation, relation)
        found.append(key_violations(df, label, schemas.PRIMARY_KEYS[relation], True))
        if relation in schemas.UNIQUE_KEYS:
            found.append(key_violations(df, label, schemas.UNIQUE_KEYS[relation], False))
    return _union(found)


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'wh_customer' AS table_name, 'customer_id' AS key_column, customer_id AS key_value, count(*) AS copies
FROM wh_customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_product', 'product_id', product_id, count(*)
FROM wh_product GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_rep', 'rep_id', CAST(rep_id AS VARCHAR), count(*)
FROM wh_rep GROUP BY rep_id HAVING rep_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_rep', 'sales_rep', sales_rep, count(*)
FROM wh_rep WHERE sales_rep IS NOT NULL GROUP BY sales_rep HAVING count(*) > 1
UNION ALL SELECT 'wh_calendar', 'time_id', CAST(time_id AS VARCHAR), count(*)
FROM wh_calendar GROUP BY time_id HAVING time_id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_calendar', 'date', CAST(date AS VARCHAR), count(*)
FROM wh_calendar WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
UNION ALL SELECT 'wh_order', 'order_id', CAST(order_id AS VARCHAR), count(*)
FROM wh_order GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
"""


def batch_key_violations(new_rows: dict[str, DataFrame]) -> DataFrame:
    """Key violations among the rows a load is about to append."""
    return check_unique_keys(new_rows)


# Fact column, the dimension it points at, and that dimension's key.
FOREIGN_KEYS = [
    ("customer_id", "dim_customer", "customer_id"),
    ("rep_id", "dim_representative", "rep_id"),
    ("product_id", "dim_product", "product_id"),
    ("time_id", "dim_time", "time_id"),
]


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL fact key values absent from their dimension, with the number of fact
    rows carrying each. Counting per value first means each anti-join sees one row
    per value, however many orders share it."""
    found = []
    for col, dim, key in FOREIGN_KEYS:
        per_value = (fact.where(F.col(col).isNotNull()).groupBy(col)
                     .agg(F.count(F.lit(1)).alias("fact_rows")))
        members = dims[dim].select(F.col(key).alias(col))
        found.append(per_value.join(members, col, "left_anti").select(
            F.lit(col).alias("key_column"), F.col(col).cast("string").alias("key_value"), "fact_rows"))
    return _union(found)


CHECK_FOREIGN_KEYS_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT 'customer_id' AS key_column, customer_id AS key_value, count(*) AS fact_rows FROM gold
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wh_customer WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL SELECT 'rep_id', CAST(rep_id AS VARCHAR), count(*) FROM gold
WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM wh_rep WHERE rep_id IS NOT NULL) GROUP BY rep_id
UNION ALL SELECT 'product_id', product_id, count(*) FROM gold
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM wh_product WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL SELECT 'time_id', CAST(time_id AS VARCHAR), count(*) FROM gold
WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM wh_calendar WHERE time_id IS NOT NULL)
GROUP BY time_id
"""


def orphan_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids used by the fact but missing from the product dimension."""
    return (fact.select("product_id").distinct()
            .join(products.select("product_id"), "product_id", "left_anti"))


ORPHAN_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM wh_order
WHERE product_id NOT IN (SELECT product_id FROM wh_product WHERE product_id IS NOT NULL)
"""


def source_order_count(raw: DataFrame) -> Column:
    """Distinct trimmed integer order ids of raw feed rows (an aggregate)."""
    return F.count_distinct(parse_integer("order_id"))


def source_revenue(raw: DataFrame) -> Column:
    """Σ quantity × unit_price over raw rows where both parse, rounded once (an aggregate)."""
    q, p = parse_decimal("quantity"), parse_decimal("unit_price")
    line = F.when(q.isNotNull() & p.isNotNull(), money.line_revenue(q, p))
    return money.round_total(F.coalesce(F.sum(line), F.lit(0)))


def reconcile_order_count(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct orders in the raw feed against distinct orders in the fact."""
    gold_orders = fact.select(F.count_distinct("order_id")).scalar()
    return (raw.agg(source_order_count(raw).alias("source_orders"))
            .withColumn("gold_orders", gold_orders)
            .withColumn("passed", F.col("source_orders") == F.col("gold_orders")))


RECONCILE_ORDER_COUNT_SQL = """
WITH s AS (SELECT count(DISTINCT TRY_CAST(trim(order_id, ' \t\n\r') AS BIGINT)) AS n FROM sales_feed
           WHERE regexp_matches(trim(order_id, ' \t\n\r'), '^[+-]?[0-9]+$')),
g AS (SELECT count(DISTINCT order_id) AS n FROM wh_order)
SELECT s.n AS source_orders, g.n AS gold_orders, s.n = g.n AS passed FROM s, g
"""


def reconcile_revenue(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Gross revenue recomputed from the raw feed against the fact's stored gross revenue
    (one row per order, as others are copies), both to cents."""
    gold = fact.dropDuplicates(["order_id"])
    gold_revenue = gold.select(money.round_total(F.coalesce(F.sum("gross_revenue"), F.lit(0)))).scalar()
    return (raw.agg(source_revenue(raw).alias("source_revenue"))
            .withColumn("gold_revenue", gold_revenue)
            .withColumn("passed", F.col("source_revenue") == F.col("gold_revenue")))


def audit_gold(raw: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Headline totals of the fact and three pass/fail checks: order count and gross
    revenue against the raw feed, and products missing from the dimension."""
    gold = fact.dropDuplicates(["order_id"])
    zero = F.lit(0).cast(money.TOTAL)
    totals = gold.agg(
        F.coalesce(F.sum("net_revenue").cast(money.TOTAL), zero).alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("gross_profit").cast(money.TOTAL), zero).alias("gross_profit"),
        F.coalesce(F.sum("gross_revenue").cast(money.TOTAL), zero).alias("gold_revenue"))
    source = raw.agg(source_order_count(raw).alias("source_orders"),
                     source_revenue(raw).alias("source_revenue"))
    orphans = orphan_products(gold, products).select(F.count(F.lit(1))).scalar()
    t = {c: totals.select(c).scalar() for c in totals.columns}
    return source.select(
        t["net_revenue"].alias("net_revenue"), t["orders"].alias("orders"),
        F.try_divide(t["net_revenue"].cast("double"), F.when(t["orders"] != 0, t["orders"])).alias("avg_ticket"),
        t["gross_profit"].alias("gross_profit"),
        "source_orders", (F.col("source_orders") == t["orders"]).alias("orders_passed"),
        "source_revenue", t["gold_revenue"].alias("gold_revenue"),
        (F.col("source_revenue") == t["gold_revenue"]).alias("revenue_passed"),
        orphans.alias("orphan_products"), (orphans == 0).alias("orphans_passed"))


def trace_order_outcomes(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """What became of every order of the raw feed: already stored, rejected by cleaning,
    dropped for lack of a representative, or loaded; and how its revenue in the feed
    differs from the fact's. `gold` is the stored fact, one row per order."""
    silver = staged(clean_sales(raw), "silver")  # read twice below
    feed = raw.groupBy(parse_integer("order_id").alias("order_id")) \
        .agg(F.count(F.lit(1)).alias("feed_rows"), source_revenue(raw).alias("feed_revenue")).where("order_id is not null")
    clean = silver.groupBy("order_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    gross = money.gross_revenue(money.exact("quantity", money.QUANTITY), money.exact("unit_price", money.PRICE))
    newest = latest_order_versions(silver).select("order_id", "sales_rep", money.round_money(gross).alias("new_revenue"))
    stored = gold.select("order_id", F.col("gross_revenue").alias("stored_revenue"), F.lit(True).alias("is_stored"))
    outcome = (F.when(F.col("is_stored"), "stored").when(F.col("clean_rows").isNull(), "rejected")
               .when(F.col("sales_rep").isNull(), "no_representative").otherwise("loaded"))
    revenue = (F.when(F.col("outcome") == "stored", F.col("stored_revenue"))
               .when(F.col("outcome") == "loaded", F.col("new_revenue")).otherwise(0).cast(money.TOTAL))
    return (feed.join(clean, "order_id", "left").join(newest, "order_id", "left").join(stored, "order_id", "left")
            .withColumn("outcome", outcome).withColumn("gold_revenue", revenue)
            .select("order_id", "outcome", "feed_rows", F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
                    "feed_revenue", "gold_revenue", (F.col("feed_revenue") - F.col("gold_revenue")).cast(money.TOTAL).alias("gap")))


METRICS = ["gross_revenue", "net_revenue","cost_of_goods_sold", "gross_profit", "net_income"]


def fact_metric_drift(gold: DataFrame, products: DataFrame, rates: dict[str, str] | None = None) -> DataFrame:
    """Stored metrics that differ from a recomputation from the row's own stored inputs
    and its product's sub-category (NULL equals NULL)."""
    rows = gold.join(products.select("product_id", "sub_category"), "product_id")
    q = F.col("quantity").cast(money.QUANTITY)
    p = F.col("unit_price").cast(money.PRICE)
    d = F.col("discount_pct").cast(money.DISCOUNT)
    e = F.col("operating_expenses").cast(money.EXPENSE)
    gross = money.gross_revenue(q, p)
    net = money.net_revenue(gross, d)
    cogs = money.cost_of_goods_sold(net, F.col("sub_category"), rates)
    profit = money.gross_profit(net, cogs)
    recomputed = {"gross_revenue": gross, "net_revenue": net, "cost_of_goods_sold": cogs,
                  "gross_profit": profit, "net_income": money.net_income(profit, e)}
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("stored"),
                               money.round_total(recomputed[m]).alias("recomputed")) for m in METRICS])
    return (rows.select("order_id", F.explode(pairs).alias("m"))
            .select("order_id", "m.metric", "m.stored", "m.recomputed")
            .where(~F.col("stored").eqNullSafe(F.col("recomputed"))))


def rep_name_variants(reps: DataFrame, gold: DataFrame) -> DataFrame:
    """Stored representatives whose names match another stored name once trimmed and
    upper-cased, with their orders; such members split one person's sales."""
    named = (reps.where(F.col("sales_rep").isNotNull())
             .withColumn("group_name", F.upper(strip("sales_rep"))))
    groups = named.groupBy("group_name").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    orders = gold.groupBy("rep_id").agg(F.count(F.lit(1)).alias("orders"))
    return (named.join(groups, "group_name").join(orders, "rep_id", "left")
            .select("rep_id", "group_name", "sales_rep",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "members"))


def orders_dropped_without_rep(base: DataFrame) -> DataFrame:
    """Newest order versions the fact load drops because no representative is named;
    their customer, product and date still enter the dimensions."""
    return base.where(F.col("sales_rep").isNull()).select(
        "order_id", "customer_id", "product_id", "order_date",
        money.round_total(money.line_revenue(F.col("quantity"), F.col("unit_price"))).alias("gross_revenue"))


def resent_stored_orders(base: DataFrame, gold: DataFrame) -> DataFrame:
    """Orders the feed re-sends although the fact holds them: the stored and the feed's
    net revenue, and whether the feed changed quantity, price or discount."""
    stored = gold.select("order_id", F.col("net_revenue").alias("stored_net"),
                         F.col("quantity").alias("_sq"), F.col("unit_price").alias("_sp"),
                         F.col("discount_pct").alias("_sd"))
    q = money.exact("quantity", money.QUANTITY)
    p = money.exact("unit_price", money.PRICE)
    d = money.exact("discount_pct", money.DISCOUNT)
    feed_net = money.round_total(money.net_revenue(money.gross_revenue(q, p), d))
    changed = ~(F.round(q, 0).cast("int").eqNullSafe(F.col("_sq"))
                & money.round_money(p).eqNullSafe(F.col("_sp"))
                & F.round(d, 2).cast(money.RATE).eqNullSafe(F.col("_sd")))
    return (base.join(stored, "order_id")
            .select("order_id", "stored_net", feed_net.alias("feed_net"),
                    (feed_net - F.col("stored_net")).cast(money.TOTAL).alias("difference"),
                    changed.alias("changed")))
