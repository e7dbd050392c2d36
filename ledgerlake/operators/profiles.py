"""Profiles of the delivered feed: value maps, per-file quality, lateness, versions.

Most profiles aggregate twice: first by the full value or row (a hash aggregate with
map-side combining, which also collapses hot keys and repeated rows), then by the
reporting key. Normalisation and parsing run once per distinct value, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import money
from ledgerlake.functions.parse import parse_decimal, parse_integer, parse_timestamp
from ledgerlake.functions.text import MISSING_TOKENS, normalize_id, normalize_label, row_key
from ledgerlake.operators import cleaning, versions
from ledgerlake.operators.cleaning import raw_rejection_reason, valid_amounts
from ledgerlake.sources.layers import staged


def _value_map(raw: DataFrame, cols: list[str], name: str, mapped: str, fn) -> DataFrame:
    """One row per distinct (column, raw value) with its row count and mapped value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias("raw_value")) for c in cols]))
    counted = (raw.select(pairs.alias("p")).select("p.*")
               .groupBy(name, "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select(name, "raw_value", fn(F.col("raw_value")).alias(mapped), "rows")


def normalize_ids_map(raw: DataFrame) -> DataFrame:
    """Each raw customer and product id with its normalised form and row count."""
    return _value_map(raw, schemas.ID_COLUMNS, "id_column", "normalized", normalize_id)


def normalize_categories_map(raw: DataFrame) -> DataFrame:
    """Each raw label value with its trimmed title-case form and row count."""
    return _value_map(raw, schemas.LABEL_COLUMNS, "column_name", "normalized", normalize_label)


def parse_dates_map(raw: DataFrame) -> DataFrame:
    """Each raw date text with its parsed timestamp (NULL when unparseable)."""
    return _value_map(raw, schemas.DATE_COLUMNS, "column_name", "parsed", parse_timestamp)


def filter_valid_amounts_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose parsed quantity, price and discount pass the amount rules."""
    q, p, d = parse_decimal("quantity"), parse_decimal("unit_price"), parse_decimal("discount_pct")
    return (raw.select("source_file", "landed_at", parse_integer("order_id").alias("order_id"),
                       q.alias("quantity"), p.alias("unit_price"), d.alias("discount_pct"))
            .filter(valid_amounts()))


def exact_duplicate_counts(raw: DataFrame) -> DataFrame:
    """One row per distinct 25-column raw value with its number of copies."""
    return raw.groupBy(*schemas.FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def undated_per_file(raw: DataFrame) -> DataFrame:
    """Per file name: all its rows and those whose order date does not parse."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(parse_timestamp("order_date").isNull(), 1)).alias("undated"))


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per delivery: rows, rows rejected by each rule (first failed rule), rows passing
    every rule, and repeats (rows beyond the first among identical raw rows, which share a key)."""
    delivery = ["source_file", "landed_at"]
    keyed = raw.select(*delivery, F.unhex(row_key(*schemas.FEED_COLUMNS)).alias("_key"), raw_rejection_reason().alias("_reason"))
    per_row = keyed.groupBy(*delivery, "_key", "_reason").agg(F.count(F.lit(1)).alias("_copies"))

    def rejected(rule: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_reason") == rule, F.col("_copies"))), F.lit(0)).cast("bigint")

    return per_row.groupBy(*delivery).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        rejected("order_id").alias("rejected_order_id"),
        rejected("quantity").alias("rejected_quantity"),
        rejected("unit_price").alias("rejected_unit_price"),
        rejected("discount_pct").alias("rejected_discount"),
        rejected("order_date").alias("rejected_date"),
        F.coalesce(F.sum(F.when(F.col("_reason").isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("passed"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated"))


def late_arrivals(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per delivery: dated rows, rows dated more than `late_after_days` days before the
    file landed, the largest lag, and rows dated after landing."""
    lag = F.datediff(F.to_date("landed_at"), F.to_date(parse_timestamp("order_date")))
    rows = raw.select("source_file", "landed_at", lag.alias("_lag"))
    return rows.groupBy("source_file", "landed_at").agg(
        F.count("_lag").alias("dated_rows"),
        F.count(F.when(F.col("_lag") > late_after_days, 1)).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("future_rows"))


def column_null_profile(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Per raw value column: rows, missing cells (NULL or a missing-value token),
    distinct non-NULL texts and the longest text in code points."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                for c in schemas.FEED_COLUMNS]))
    values = (raw.select(pairs.alias("p")).select("p.*")
              .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")))
    missing = F.col("v").isNull() | F.col("v").isin(*tokens)
    return values.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count("v").alias("distinct_values"),
        F.max(F.char_length("v")).cast("int").alias("max_length"))


def order_version_history(silver: DataFrame) -> DataFrame:
    """Orders with more than one clean row: rows, versions (distinct order dates), the
    most products on one version, and the first and last version dates."""
    per_version = silver.groupBy("order_id", "order_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("product_id").alias("_lines"))
    return (per_version.groupBy("order_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max("_lines").cast("bigint").alias("lines"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"))
        .where(F.col("rows") > 1))


def redelivered_files(raw: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether all deliveries hold the same
    multiset of rows (by counting each distinct row's key per delivery)."""
    deliveries = raw.groupBy("source_file").agg(
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    multi = deliveries.where(F.col("deliveries") > 1)
    per_row = (raw.join(F.broadcast(multi.select("source_file")), "source_file", "left_semi")  # file names alone
               .groupBy("source_file", "landed_at", F.unhex(row_key(*schemas.FEED_COLUMNS)).alias("_key"))
               .agg(F.count(F.lit(1)).alias("_n")))
    per_value = per_row.groupBy("source_file", "_key").agg(
        F.count(F.lit(1)).alias("_in"), F.min("_n").alias("_lo"), F.max("_n").alias("_hi"))
    agree = (per_value.join(multi.select("source_file", "deliveries"), "source_file")
             .groupBy("source_file").agg(
                 F.bool_and((F.col("_in") == F.col("deliveries")) & (F.col("_lo") == F.col("_hi"))).alias("identical")))
    return multi.join(agree, "source_file", "left").select(
        "source_file", "deliveries", "first_landed", "last_landed",
        F.coalesce("identical", F.lit(True)).alias("identical"))


def customer_attribute_conflicts(base: DataFrame) -> DataFrame:
    """Customers and products whose newest order versions offer more than one distinct
    attribute tuple (NULL equals NULL)."""
    def conflicts(entity: str, key: str, attrs: list[str]) -> DataFrame:
        return (base.groupBy(key).agg(
            F.count_distinct(F.struct(*attrs)).alias("variants"), F.count(F.lit(1)).alias("orders"))
            .where(F.col("variants") > 1)
            .select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "variants", "orders"))
    return conflicts("customer", "customer_id", schemas.CUSTOMER_ATTRIBUTES).unionByName(
        conflicts("product", "product_id", schemas.PRODUCT_ATTRIBUTES))


HISTORY_ATTRIBUTES = ["customer_segment", "customer_type", "region", "churn_flag"]


def customer_history_scd2(silver: DataFrame) -> DataFrame:
    """A type-2 history of each customer's segment, type, region and churn flag: a new
    version starts whenever the tuple differs from the previous row's, rows taken by
    order date, then tuple.

    Rows are compared within one month of a customer; what a month takes over from the
    one before, and where the next version starts, come from one row per month. So no
    task holds all rows of a large customer."""
    month = ["customer_id", "_month"]
    points = staged(silver.select("customer_id", "order_date", *HISTORY_ATTRIBUTES).distinct()
                    .withColumn("_month", F.trunc("order_date", "month")), "history-points")
    current = F.struct(*HISTORY_ATTRIBUTES)
    within = Window.partitionBy(*month).orderBy(F.col("order_date").asc(), *[F.col(c).asc_nulls_last() for c in HISTORY_ATTRIBUTES])
    months = Window.partitionBy("customer_id").orderBy("_month")
    rows = points.select("*", F.lag(current).over(within).alias("_before"), F.lead("order_date").over(within).isNull().alias("_closes"))
    taken_over = rows.where("_closes").select(*month, F.lag(current).over(months).alias("_taken_over"))
    starts = (rows.join(taken_over, month)
              .where(~F.coalesce("_before", "_taken_over").eqNullSafe(current))
              .select(*month, "order_date", *HISTORY_ATTRIBUTES, F.lead("order_date").over(within).alias("_next")))
    later = (starts.groupBy(*month).agg(F.min("order_date").alias("_first"))
             .select(*month, F.lead("_first").over(months).alias("_later")))
    return (starts.join(later, month).withColumn("valid_to", F.coalesce("_next", "_later"))
            .select("customer_id", F.col("order_date").alias("valid_from"), *HISTORY_ATTRIBUTES,
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def hot_customer_share(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most clean rows (ties by id) and their share of rows,
    items and gross revenue: the skew a loader has to live with."""
    line = money.line_revenue(F.col("quantity"), F.col("unit_price"))
    per = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("items"), F.sum(line).alias("_gross"))
    totals = silver.agg(F.count(F.lit(1)).alias("n"), F.sum(line).alias("g"))
    n, g = totals.select("n").scalar(), totals.select("g").scalar()
    top = per.orderBy(F.col("rows").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "rows",
        F.try_divide(F.col("rows").cast("double"), n.cast("double")).alias("share_rows"), "items",
        money.round_total(F.col("_gross")).alias("gross_revenue"),
        F.try_divide(F.col("_gross").cast("double"), F.when(g != 0, g.cast("double"))).alias("share_revenue"))


def product_basket_pairs(silver: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Product pairs bought together in at least `min_baskets` baskets (a basket is the
    set of products of one version of one order), with support and confidences.

    Products in fewer than `min_baskets` baskets cannot be in a qualifying pair, so they
    are removed before the pairs of each basket are formed; a basket is one version of
    one order, so the pairs formed per basket are bounded by that order's lines."""
    items = silver.select("order_id", "order_date", "product_id").distinct()
    total = items.select(F.count_distinct("order_id", "order_date")).scalar()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_b"))
    frequent = items.join(per_product.where(F.col("_b") >= min_baskets).select("product_id"), "product_id", "left_semi")
    a = frequent.select("order_id", "order_date", F.col("product_id").alias("product_a"))
    b = frequent.select("order_id", "order_date", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, ["order_id", "order_date"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("_b").alias("_ba"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("_b").alias("_bb"))
    return (pairs.join(pa, "product_a").join(pb, "product_b").select(
        "product_a", "product_b", "baskets",
        F.try_divide(F.col("baskets").cast("double"), F.lit(total).cast("double")).alias("support"),
        (F.col("baskets") / F.col("_ba")).alias("confidence_ab"),
        (F.col("baskets") / F.col("_bb")).alias("confidence_ba")))


def revenue_as_known(raw: DataFrame) -> DataFrame:
    """Each order month's revenue as it was known at the end of every month with deliveries.

    An order counts with its newest version landed by then, so late rows and corrections
    revise earlier figures. Only the versions that were once the newest are followed: each adds
    its revenue in the month it landed and takes back that of the version before it."""
    month = lambda c: F.trunc(F.to_date(c), "month")
    typed = raw.select(month("landed_at").alias("known_month"), *[c.alias(n) for c, n in zip(cleaning._typed_columns(), schemas.FEED_COLUMNS)])
    versions_of_month = versions.first_per_key(typed.filter(cleaning.silver_filter()), ["order_id", "known_month"], versions.version_order())
    net = money.net_revenue(money.exact("quantity", money.QUANTITY) * money.exact("unit_price", money.PRICE), money.exact("discount_pct", money.DISCOUNT))
    placed = versions_of_month.withColumn("place", F.row_number().over(Window.partitionBy("order_id").orderBy(*versions.version_order(), "known_month"))) \
        .select("order_id", "known_month", "place", month("order_date").alias("order_month"), net.alias("net"))
    in_time = Window.partitionBy("order_id").orderBy("known_month")
    newest = placed.withColumn("best", F.min("place").over(in_time)).where("place = best")
    before = F.lag(F.struct("order_month", "net")).over(in_time)
    events = newest.withColumn("before", before)
    come = events.select("known_month", "order_month", F.lit(1).alias("orders"), "net")
    gone = events.where("before is not null").select("known_month", F.col("before.order_month").alias("order_month"), F.lit(-1).alias("orders"), -F.col("before.net"))
    changes = staged(come.union(gone).groupBy("known_month", "order_month").agg(F.sum("orders").alias("orders"), F.sum("net").alias("net")), "revenue-changes")
    # From here on there is one row per pair of months.
    months = raw.select(month("landed_at").alias("as_of")).distinct().withColumn("n", F.row_number().over(Window.orderBy("as_of")))
    known = (changes.join(months, F.col("known_month") <= F.col("as_of")).groupBy("as_of", "n", "order_month")
             .agg(F.sum("orders").alias("orders"), money.round_total(F.sum("net")).alias("net_revenue")).where("orders > 0"))
    last = Window.partitionBy("order_month").orderBy("n")
    revision = F.when(F.lag("n").over(last) == F.col("n") - 1, F.col("net_revenue") - F.lag("net_revenue").over(last))
    return known.select(F.col("as_of").alias("known_month"), "order_month", "orders", "net_revenue", revision.cast(money.TOTAL).alias("revision"))
