"""Bronze to silver: typed reading, normalisation, validity rules and de-duplication.

The whole chain is one lazy plan, scan -> project -> filter -> aggregate, whose only
shuffle is the de-duplication; every rule runs before it, so the shuffle carries
only rows that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.parse import parse_decimal, parse_integer, parse_timestamp
from ledgerlake.functions.text import MISSING_TOKENS, normalize_id, normalize_label, null_if_missing


def scan_raw_feed(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """The 25 value columns, bound by name: missing-value tokens become NULL, order_id
    and the seven amounts are parsed, all other text (dates included) is kept as is."""
    cols = []
    for c in schemas.FEED_COLUMNS:
        if c == "order_id":
            cols.append(parse_integer(c).alias(c))
        elif c in schemas.AMOUNT_COLUMNS:
            cols.append(parse_decimal(c).alias(c))
        else:
            cols.append(null_if_missing(c, tokens).alias(c))
    return raw.select(*cols)


def normalize_ids(df: DataFrame, cols: list[str] = schemas.ID_COLUMNS) -> DataFrame:
    """Trim and upper-case the id columns; a missing id becomes 'NAN'."""
    return df.withColumns({c: normalize_id(c) for c in cols})


def normalize_categories(df: DataFrame, cols: list[str] = schemas.LABEL_COLUMNS) -> DataFrame:
    """Trim and title-case the label columns by letter runs; a missing label becomes 'Nan'."""
    return df.withColumns({c: normalize_label(c) for c in cols})


def parse_dates(df: DataFrame, cols: list[str] = schemas.DATE_COLUMNS) -> DataFrame:
    """Parse the date texts into timestamps without zone; bad values become NULL."""
    return df.withColumns({c: parse_timestamp(c) for c in cols})


def valid_amounts(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                  discount_pct: Column | str = "discount_pct") -> Column:
    """quantity > 0, unit_price >= 0 and 0 <= discount_pct <= 1; NULL and NaN fail."""
    q, p, d = (F.col(c) if isinstance(c, str) else c for c in (quantity, unit_price, discount_pct))
    # Each use of a value parses its text again below the projection. NaN counts as above 1.
    rule = (F.nanvl(q, F.lit(-1.0)) > 0) & (F.nanvl(p, F.lit(-1.0)) >= 0) & (d >= 0) & (d <= 1)
    return F.coalesce(rule, F.lit(False))


def filter_valid_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose amounts are valid numbers in range."""
    return df.filter(valid_amounts())


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row of each set of rows equal in every column (NULL equals NULL)."""
    return df.distinct()


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows whose order date is missing or did not parse."""
    return df.filter(F.col("order_date").isNotNull())


def typed_feed(raw: DataFrame) -> DataFrame:
    """Every feed row with ids and labels normalised and dates and amounts parsed, in
    one projection; nothing is filtered yet."""
    return raw.select(*[c.alias(n) for c, n in zip(_typed_columns(), schemas.FEED_COLUMNS)])


def _typed_columns() -> list[Column]:
    out = []
    for c in schemas.FEED_COLUMNS:
        if c == "order_id":
            out.append(parse_integer(c))
        elif c in schemas.AMOUNT_COLUMNS:
            out.append(parse_decimal(c))
        elif c in schemas.ID_COLUMNS:
            out.append(normalize_id(c))
        elif c in schemas.LABEL_COLUMNS:
            out.append(normalize_label(c))
        elif c in schemas.DATE_COLUMNS:
            out.append(parse_timestamp(c))
        else:
            out.append(null_if_missing(c))
    return out


def silver_filter() -> Column:
    """All row rules of cleaning: an integer order id, valid amounts and a parsed order date."""
    return F.col("order_id").isNotNull() & valid_amounts() & F.col("order_date").isNotNull()


def clean_sales(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Bronze to silver: the typed feed, rows failing a rule dropped, repeats collapsed.

    Repeats are judged after normalising, so rows that differ only in id case or
    surrounding spaces count as one. With `parts`, the result has so many partitions by order."""
    valid = typed_feed(raw).filter(silver_filter())
    # Equal rows have equal order ids, so the rows of an order are all that a repeat is looked for in.
    return drop_exact_duplicates(valid if parts is None else valid.repartition(parts, "order_id"))


# Rules of cleaning in the order they are checked; a rejected row is reported with
# the first one it fails.
REJECTION_RULES = ["order_id", "quantity", "unit_price", "discount_pct", "order_date"]


def rejection_reason(order_id: Column | str = "order_id", quantity: Column | str = "quantity",
                     unit_price: Column | str = "unit_price", discount_pct: Column | str = "discount_pct",
                     order_date: Column | str = "order_date") -> Column:
    """The first rule a typed row fails, or NULL when it passes them all."""
    o, q, p, d, t = (F.col(c) if isinstance(c, str) else c
                     for c in (order_id, quantity, unit_price, discount_pct, order_date))
    ok_q = F.coalesce((q > 0) & ~F.isnan(q), F.lit(False))
    ok_p = F.coalesce((p >= 0) & ~F.isnan(p), F.lit(False))
    ok_d = F.coalesce((d >= 0) & (d <= 1) & ~F.isnan(d), F.lit(False))
    return (F.when(o.isNull(), "order_id")
            .when(~ok_q, "quantity")
            .when(~ok_p, "unit_price")
            .when(~ok_d, "discount_pct")
            .when(t.isNull(), "order_date"))


def raw_rejection_reason() -> Column:
    """The first rule a raw (untyped) feed row fails, parsing only what the rules read."""
    return rejection_reason(parse_integer("order_id"), parse_decimal("quantity"),
                            parse_decimal("unit_price"), parse_decimal("discount_pct"),
                            parse_timestamp("order_date"))


def quarantine_rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, with the first rule it fails. Rows removed
    only as repeats are not rejected."""
    return (raw.select("source_file", "landed_at", "order_id", raw_rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def cleaning_row_counts(raw: DataFrame) -> DataFrame:
    """Rows surviving each stage of cleaning, in one row: all raw rows, rows with an
    integer order id and valid amounts, distinct normalised rows among those, and the
    dated ones among the distinct (the silver row count)."""
    typed = typed_feed(raw)
    valid = F.col("order_id").isNotNull() & valid_amounts()
    flagged = typed.withColumn("_valid", valid)
    # One aggregation over (validity, row): its groups give the distinct valid rows,
    # and their copy counts add up to the raw and valid totals.
    groups = flagged.groupBy("_valid", *schemas.FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.sum(F.when(F.col("_valid"), F.col("_copies")).otherwise(0)).cast("bigint").alias("valid_amounts"),
        F.count(F.when(F.col("_valid"), F.lit(1))).cast("bigint").alias("deduplicated"),
        F.count(F.when(F.col("_valid") & F.col("order_date").isNotNull(), F.lit(1))).cast("bigint").alias("silver_rows"),
    ).select(
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("valid_amounts", F.lit(0)).cast("bigint").alias("valid_amounts"),
        "deduplicated", "silver_rows",
    )
