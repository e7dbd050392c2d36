"""Sales marts over the order fact.

Every mart takes `gold`, the fact with replayed copies collapsed (the distinct rows of
the stored fact), and the dimensions it needs. Aggregations are hash aggregates with
map-side partial aggregation, so a customer or product holding a large share of the
orders costs no more than any other key. Money sums stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import TOTAL
from ledgerlake.functions.text import MISSING_ID
from ledgerlake.operators.ranking import with_running_sums
from ledgerlake.operators.suiting import best_of_blocks
from ledgerlake.sources.layers import staged


def _sum(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def dated(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows with their calendar date; rows whose time_id is unknown are left out."""
    return gold.join(calendar.select("time_id", "date"), "time_id", "inner")


def with_sub_category(gold: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with their product's stored sub-category; unknown products are left out."""
    return gold.join(products.select("product_id", "sub_category"), "product_id", "inner")


# --- the two views of the warehouse -------------------------------------------------

def sales_kpis(gold: DataFrame) -> DataFrame:
    """Headline figures: orders, items, gross and net revenue, average ticket (net per
    order with a known net) and the unweighted mean discount. On an empty fact the count
    is 0 and the rest NULL."""
    return gold.agg(
        F.count(F.lit(1)).alias("qtd_pedidos"),
        F.sum("quantity").cast("bigint").alias("total_itens_vendidos"),
        _sum("gross_revenue").alias("faturamento_bruto_total"),
        _sum("net_revenue").alias("faturamento_liquido_total"),
        _ratio(F.sum("net_revenue"), F.count("net_revenue")).alias("ticket_medio"),
        _ratio(F.sum("discount_pct"), F.count("discount_pct")).alias("desconto_medio"),
    )


SALES_KPIS_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT count(*) AS qtd_pedidos,
       CAST(sum(quantity) AS BIGINT) AS total_itens_vendidos,
       CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS faturamento_bruto_total,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS faturamento_liquido_total,
       CAST(sum(net_revenue) AS DOUBLE) / nullif(count(net_revenue), 0) AS ticket_medio,
       CAST(sum(discount_pct) AS DOUBLE) / nullif(count(discount_pct), 0) AS desconto_medio
FROM gold
"""


def customer_recurrence(gold: DataFrame) -> DataFrame:
    """Orders per customer; 'Novo' (new) for one order, 'Recorrente' (repeat) for more."""
    return (gold.groupBy("customer_id").agg(F.count(F.lit(1)).alias("qtd_compras"))
            .withColumn("status_recorrencia",
                        F.when(F.col("qtd_compras") == 1, "Novo")
                        .when(F.col("qtd_compras") > 1, "Recorrente")))


CUSTOMER_RECURRENCE_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT customer_id, count(*) AS qtd_compras,
       CASE WHEN count(*) = 1 THEN 'Novo' WHEN count(*) > 1 THEN 'Recorrente' END AS status_recorrencia
FROM gold GROUP BY customer_id
"""


# --- totals and product groups -------------------------------------------------------

def gold_totals(gold: DataFrame) -> DataFrame:
    """Net revenue, distinct orders, net revenue per order and gross profit (sums are 0
    on an empty fact)."""
    zero = F.lit(0).cast(TOTAL)
    return gold.agg(
        F.coalesce(_sum("net_revenue"), zero).alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(_sum("gross_profit"), zero).alias("gross_profit"),
    ).select("net_revenue", "orders",
             _ratio(F.col("net_revenue"), F.col("orders")).alias("avg_ticket"), "gross_profit")


GOLD_TOTALS_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(22,2)) AS net_revenue,
       count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(net_revenue), 0) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_ticket,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(22,2)) AS gross_profit
FROM gold
"""


def distinct_categories(products: DataFrame) -> DataFrame:
    """The category values of the product dimension, compared exactly."""
    return products.select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM wh_product"


def top_categories(gold: DataFrame, products: DataFrame, k: int = 2) -> DataFrame:
    """The k sub-categories with the largest net revenue (ties by name). The top-k is a
    distributed take-ordered: each task keeps k rows."""
    sums = (with_sub_category(gold, products).groupBy("sub_category")
            .agg(_sum("net_revenue").alias("net_revenue")))
    top = sums.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("sub_category").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("sub_category").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sub_category", "net_revenue")


TOP_CATEGORIES_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
s AS (SELECT p.sub_category, CAST(sum(g.net_revenue) AS DECIMAL(22,2)) AS net_revenue
      FROM gold g JOIN wh_product p USING (product_id) GROUP BY p.sub_category)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, sub_category ASC NULLS LAST) AS INTEGER) AS rank,
       sub_category, net_revenue
FROM s QUALIFY rank <= 2
"""


def category_margins(gold: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, gross profit and margin (profit / net) per stored sub-category."""
    return (with_sub_category(gold, products).groupBy("sub_category")
            .agg(_sum("net_revenue").alias("net_revenue"), _sum("gross_profit").alias("gross_profit"))
            .withColumn("margin", _ratio(F.col("gross_profit"), F.col("net_revenue"))))


CATEGORY_MARGINS_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT p.sub_category, CAST(sum(g.net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(g.gross_profit) AS DECIMAL(22,2)) AS gross_profit,
       CAST(sum(g.gross_profit) AS DOUBLE) / nullif(CAST(sum(g.net_revenue) AS DOUBLE), 0) AS margin
FROM gold g JOIN wh_product p USING (product_id) GROUP BY p.sub_category
"""


def top_products_per_subcategory(gold: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the largest net revenue in each sub-category (ties by id)."""
    sums = (gold.groupBy("product_id").agg(_sum("net_revenue").alias("net_revenue"))
            .join(products.select("product_id", "product_name", "sub_category"), "product_id"))
    w = Window.partitionBy("sub_category").orderBy(F.col("net_revenue").desc_nulls_last(),
                                                   F.col("product_id").asc())
    return (sums.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("sub_category", "rank", "product_id", "product_name", "net_revenue"))


TOP_PRODUCTS_PER_SUBCATEGORY_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
s AS (SELECT product_id, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue FROM gold GROUP BY product_id)
SELECT p.sub_category,
       CAST(row_number() OVER (PARTITION BY p.sub_category ORDER BY s.net_revenue DESC NULLS LAST, s.product_id) AS INTEGER) AS rank,
       s.product_id, p.product_name, s.net_revenue
FROM s JOIN wh_product p USING (product_id)
QUALIFY rank <= 3
"""


def discount_band_analysis(gold: DataFrame) -> DataFrame:
    """Orders, revenue, profit, average ticket and margin per stored discount level."""
    return (gold.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum("gross_revenue").alias("gross_revenue"),
        _sum("net_revenue").alias("net_revenue"),
        _sum("gross_profit").alias("gross_profit"))
        .withColumn("avg_ticket", _ratio(F.col("net_revenue"), F.col("orders")))
        .withColumn("margin", _ratio(F.col("gross_profit"), F.col("net_revenue"))))


DISCOUNT_BAND_ANALYSIS_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT discount_pct, count(*) AS orders,
       CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(gross_profit) AS DECIMAL(22,2)) AS gross_profit,
       CAST(sum(net_revenue) AS DOUBLE) / count(*) AS avg_ticket,
       CAST(sum(gross_profit) AS DOUBLE) / nullif(CAST(sum(net_revenue) AS DOUBLE), 0) AS margin
FROM gold GROUP BY discount_pct
"""


# --- customers -----------------------------------------------------------------------

def churn_retention(customers: DataFrame) -> DataFrame:
    """Customers and their share of the dimension per churn flag value (NULL a group)."""
    counts = customers.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("customers"))
    total = customers.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", _ratio(F.col("customers"), total))


CHURN_RETENTION_SQL = """
SELECT churn_flag, count(*) AS customers,
       count(*)::DOUBLE / (SELECT count(*) FROM wh_customer) AS share
FROM wh_customer GROUP BY churn_flag
"""


def churn_by_region(customers: DataFrame) -> DataFrame:
    """Churned and unknown customers and the churn rate among known flags, per region
    and segment of the customer dimension."""
    return (customers.groupBy("region", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churn_flag") == "1", 1)).alias("churned"),
        F.count(F.when(F.col("churn_flag").isNull(), 1)).alias("unknown"))
        .withColumn("churn_rate", _ratio(F.col("churned"), F.col("customers") - F.col("unknown"))))


CHURN_BY_REGION_SQL = """
SELECT region, customer_segment, count(*) AS customers,
       count(*) FILTER (WHERE churn_flag = '1') AS churned,
       count(*) FILTER (WHERE churn_flag IS NULL) AS unknown,
       (count(*) FILTER (WHERE churn_flag = '1'))::DOUBLE
         / nullif(count(*) - count(*) FILTER (WHERE churn_flag IS NULL), 0) AS churn_rate
FROM wh_customer GROUP BY region, customer_segment
"""


def customer_lifetime_value(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, net revenue, average ticket and
    gross profit."""
    return (dated(gold, calendar).groupBy("customer_id").agg(
        F.min("date").alias("first_order"), F.max("date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        _sum("net_revenue").alias("net_revenue"),
        _sum("gross_profit").alias("gross_profit"))
        .select("customer_id", "first_order", "last_order", "orders", "net_revenue",
                _ratio(F.col("net_revenue"), F.col("orders")).alias("avg_ticket"), "gross_profit"))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT customer_id, min(c.date) AS first_order, max(c.date) AS last_order, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(net_revenue) AS DOUBLE) / count(*) AS avg_ticket,
       CAST(sum(gross_profit) AS DECIMAL(22,2)) AS gross_profit
FROM gold g JOIN wh_calendar c USING (time_id) GROUP BY customer_id
"""


def rfm_scores(gold: DataFrame, calendar: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to `levels`.

    With n customers, a customer's score is ceil(levels × c / n), c being the number of
    customers whose value is at most theirs (at least, for recency), so tied customers
    share a score. One running sum over the distinct values of all three measures gives
    the counts. As scores rise with the value, the least value of each score is all that
    is needed to score a customer: at most 3 × `levels` numbers, and no join on values
    that many customers share."""
    rows = dated(gold, calendar)
    as_of = rows.select(F.max("date")).scalar()
    per = staged(rows.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        _sum("net_revenue").alias("monetary")), "customer-values")
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    values = (per.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast(TOTAL).alias("value"))
                                             for name, value in measures.items()])).alias("v")).select("v.*")
              .where(F.col("value").isNotNull()).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("_n")))
    counts = with_running_sums(values, [F.col("measure").asc(), F.col("value").asc()], {
        name: F.when(F.col("measure") == name, F.col("_n")).otherwise(0) for name in measures})
    at_most = F.coalesce(*[F.when(F.col("measure") == name, F.col(name)) for name in measures])
    least = (counts.select("measure", "value", F.ceil(F.lit(levels) * at_most / F.lit(per.count())).cast("int").alias("score"))
             .groupBy("measure", "score").agg(F.min("value").alias("least")).orderBy("score").collect())

    def score(name: str) -> Column:
        found = F.lit(0)
        for row in least:
            if row["measure"] == name:
                found = F.when(measures[name] >= F.lit(row["least"]), F.lit(row["score"])).otherwise(found)
        return found.alias(name)

    return per.select("customer_id", "recency_days", "frequency", "monetary", *[score(name) for name in measures])


RFM_SCORES_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
d AS (SELECT g.*, c.date FROM gold g JOIN wh_calendar c USING (time_id)),
per AS (SELECT customer_id,
               CAST(date_diff('day', max(date), (SELECT max(date) FROM d)) AS INTEGER) AS recency_days,
               count(*) AS frequency, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS monetary
        FROM d GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM per)
SELECT p.customer_id, p.recency_days, p.frequency, p.monetary,
  CAST(ceil(5.0 * (SELECT count(*) FROM per q WHERE q.recency_days >= p.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(ceil(5.0 * (SELECT count(*) FROM per q WHERE q.frequency <= p.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(ceil(5.0 * (SELECT count(*) FROM per q WHERE q.monetary <= p.monetary) / n.n) AS INTEGER) AS m_score
FROM per p, n
"""


def customer_concentration(gold: DataFrame) -> DataFrame:
    """Each customer's share of net revenue, their rank (net revenue descending, ties by
    id) and the cumulative share of ranks 1 to theirs."""
    per = staged(gold.groupBy("customer_id").agg(_sum("net_revenue").alias("net_revenue")), "customer-revenue")
    total = per.select(F.sum("net_revenue")).scalar()
    ranked = with_running_sums(per, [F.col("net_revenue").desc(), F.col("customer_id").asc()],
                               {"rank": F.lit(1), "_cum": F.col("net_revenue")})
    return ranked.select(
        "customer_id", "net_revenue", _ratio(F.col("net_revenue"), total).alias("share"),
        F.col("rank").cast("bigint").alias("rank"), _ratio(F.col("_cum"), total).alias("cumulative_share"))


CUSTOMER_CONCENTRATION_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
per AS (SELECT customer_id, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue FROM gold GROUP BY customer_id),
t AS (SELECT sum(net_revenue) AS total FROM per)
SELECT customer_id, net_revenue, net_revenue::DOUBLE / nullif(t.total::DOUBLE, 0) AS share,
       row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS rank,
       (sum(net_revenue) OVER (ORDER BY net_revenue DESC, customer_id ROWS UNBOUNDED PRECEDING))::DOUBLE
         / nullif(t.total::DOUBLE, 0) AS cumulative_share
FROM per, t
"""


def cohort_retention(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later. The
    anonymous member 'NAN' is left out. Rows are first collapsed to distinct
    (customer, month) pairs, so a customer with many orders weighs one row a month."""
    months = (dated(gold, calendar).where(F.col("customer_id") != "NAN")
              .select("customer_id", F.trunc("date", "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_id")
              .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    _ratio(F.col("active"), F.col("cohort_size")).alias("retention")))


COHORT_RETENTION_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
m AS (SELECT DISTINCT customer_id, date_trunc('month', c.date)::DATE AS month
      FROM gold g JOIN wh_calendar c USING (time_id) WHERE customer_id <> 'NAN'),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active, count(*)::DOUBLE / s.cohort_size AS retention
FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month)
GROUP BY f.cohort_month, month_offset, s.cohort_size
"""


def new_vs_returning_monthly(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time and returning ones, with the net
    revenue of each group ('NAN' left out)."""
    monthly = (dated(gold, calendar).where(F.col("customer_id") != "NAN")
               .groupBy("customer_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("net_revenue").alias("_net")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("_first"))
    is_new = F.col("month") == F.col("_first")
    return (monthly.join(first, "customer_id").groupBy("month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("_net"))), F.lit(0)).cast(TOTAL).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("_net"))), F.lit(0)).cast(TOTAL).alias("returning_revenue")))


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
m AS (SELECT customer_id, date_trunc('month', c.date)::DATE AS month, sum(net_revenue) AS net
      FROM gold g JOIN wh_calendar c USING (time_id) WHERE customer_id <> 'NAN' GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY 1)
SELECT month,
       count(*) FILTER (WHERE month = first) AS new_customers,
       count(*) FILTER (WHERE month <> first) AS returning_customers,
       CAST(coalesce(sum(net) FILTER (WHERE month = first), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(net) FILTER (WHERE month <> first), 0) AS DECIMAL(22,2)) AS returning_revenue
FROM m JOIN f USING (customer_id) GROUP BY month
"""


def region_segment_sales(gold: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue by customer region and segment with region subtotals and a grand
    total (a ROLLUP); NULL region or segment values stay groups of their own."""
    rows = gold.join(customers.select("customer_id", "region", "customer_segment"), "customer_id")
    level = F.grouping_id("region", "customer_segment")
    return (rows.rollup("region", "customer_segment").agg(
        level.alias("_level"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        _sum("net_revenue").alias("net_revenue"))
        .select(F.when(F.col("_level") == 0, "detail").when(F.col("_level") == 1, "region")
                .otherwise("total").alias("level"),
                "region", "customer_segment", "customers", "orders", "net_revenue"))


REGION_SEGMENT_SALES_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
r AS (SELECT g.*, c.region, c.customer_segment FROM gold g JOIN wh_customer c USING (customer_id))
SELECT CASE grouping(region, customer_segment) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
FROM r GROUP BY ROLLUP (region, customer_segment)
"""


# --- time ----------------------------------------------------------------------------

def monthly_sales_trend(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, items, net revenue and gross profit per calendar month."""
    rows = gold.join(calendar.select("time_id", "year", "month"), "time_id")
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("items"),
        _sum("net_revenue").alias("net_revenue"),
        _sum("gross_profit").alias("gross_profit"))


MONTHLY_SALES_TREND_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT c.year, c.month, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS items,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sum(gross_profit) AS DECIMAL(22,2)) AS gross_profit
FROM gold g JOIN wh_calendar c USING (time_id) GROUP BY c.year, c.month
"""


def running_daily_revenue(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net revenue per order day, its running total within the year and the sum over the
    seven calendar days ending that day. The windows run over one row per day."""
    daily = dated(gold, calendar).groupBy("date").agg(_sum("net_revenue").alias("net_revenue"))
    ytd = Window.partitionBy(F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    day_number = F.unix_date("date")
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("date", "net_revenue",
                        F.sum("net_revenue").over(ytd).cast(TOTAL).alias("ytd_net_revenue"),
                        F.sum("net_revenue").over(week).cast(TOTAL).alias("trailing_7d"))


RUNNING_DAILY_REVENUE_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
d AS (SELECT c.date, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
      FROM gold g JOIN wh_calendar c USING (time_id) GROUP BY c.date)
SELECT a.date, a.net_revenue,
       (SELECT CAST(sum(b.net_revenue) AS DECIMAL(22,2)) FROM d b
         WHERE year(b.date) = year(a.date) AND b.date <= a.date) AS ytd_net_revenue,
       (SELECT CAST(sum(b.net_revenue) AS DECIMAL(22,2)) FROM d b
         WHERE b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date) AS trailing_7d
FROM d a
"""


def year_over_year_growth(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly net revenue beside the same month a year earlier, with the growth."""
    monthly = (gold.join(calendar.select("time_id", "year", "month"), "time_id")
               .groupBy("year", "month").agg(_sum("net_revenue").alias("net_revenue")))
    prior = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("net_revenue").alias("prior_year"))
    return (monthly.join(prior, ["year", "month"], "left")
            .withColumn("growth", _ratio(F.col("net_revenue"), F.col("prior_year")) - 1)
            .select("year", "month", "net_revenue", "prior_year", "growth"))


YEAR_OVER_YEAR_GROWTH_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
m AS (SELECT c.year, c.month, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
      FROM gold g JOIN wh_calendar c USING (time_id) GROUP BY 1, 2)
SELECT a.year, a.month, a.net_revenue, b.net_revenue AS prior_year,
       a.net_revenue::DOUBLE / nullif(b.net_revenue::DOUBLE, 0) - 1 AS growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""


# --- channels and representatives ----------------------------------------------------

def revenue_by_channel_payment(gold: DataFrame) -> DataFrame:
    """Orders and net revenue per channel and payment method, channel subtotals and a
    grand total (a ROLLUP), each with its share of the total."""
    level = F.grouping_id("sales_channel", "payment_method")
    rolled = gold.rollup("sales_channel", "payment_method").agg(
        level.alias("_level"), F.count(F.lit(1)).alias("orders"), _sum("net_revenue").alias("net_revenue"))
    total = gold.select(F.sum("net_revenue")).scalar()
    return rolled.select(
        F.when(F.col("_level") == 0, "detail").when(F.col("_level") == 1, "channel")
        .otherwise("total").alias("level"),
        "sales_channel", "payment_method", "orders", "net_revenue",
        _ratio(F.col("net_revenue"), total).alias("share"))


REVENUE_BY_CHANNEL_PAYMENT_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order)
SELECT CASE grouping(sales_channel, payment_method) WHEN 0 THEN 'detail' WHEN 1 THEN 'channel' ELSE 'total' END AS level,
       sales_channel, payment_method, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       sum(net_revenue)::DOUBLE / nullif((SELECT sum(net_revenue) FROM gold)::DOUBLE, 0) AS share
FROM gold GROUP BY ROLLUP (sales_channel, payment_method)
"""


def rep_leaderboard(gold: DataFrame, reps: DataFrame) -> DataFrame:
    """Representatives ranked by net revenue; ties share a rank. The ranking window runs
    over one row per representative."""
    per = gold.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("orders"), _sum("net_revenue").alias("net_revenue"),
        _sum("gross_profit").alias("gross_profit"))
    named = per.join(reps.select("rep_id", "sales_rep"), "rep_id", "left")
    w = Window.orderBy(F.col("net_revenue").desc_nulls_last())
    return named.select("rep_id", "sales_rep", "orders", "net_revenue", "gross_profit",
                        F.rank().over(w).cast("int").alias("rank"))


REP_LEADERBOARD_SQL = """
WITH gold AS (SELECT DISTINCT * FROM wh_order),
per AS (SELECT rep_id, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
               CAST(sum(gross_profit) AS DECIMAL(22,2)) AS gross_profit FROM gold GROUP BY rep_id)
SELECT p.rep_id, r.sales_rep, p.orders, p.net_revenue, p.gross_profit,
       CAST(rank() OVER (ORDER BY p.net_revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM per p LEFT JOIN wh_rep r USING (rep_id)
"""


def revenue_bridge(gold: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """What changed each sub-category's net revenue from one year to the next.

    A product sold in both years changes it by volume, by gross price and by discount, in
    that order; one that is new, gone or without positive sales by its whole revenue. Years are
    compared if both have orders. Unknown products share the group NULL."""
    sums = (gold.join(calendar.select("time_id", "year"), "time_id").groupBy("year", "product_id")
            .agg(*[F.sum(c).alias(c) for c in ("quantity", "gross_revenue", "net_revenue")]))
    sums = staged(sums, "product-years")
    years = sums.select("year").distinct()
    both = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    columns = [("quantity", "Q"), ("gross_revenue", "G"), ("net_revenue", "N")]
    zero = F.lit(0).cast(TOTAL)
    here = sums.select("year", "product_id", *[F.col(c).cast(TOTAL).alias(x) for c, x in columns], *[zero.alias(f"last_{x}") for _, x in columns])
    past = sums.select((F.col("year") + 1).alias("year"), "product_id", *[zero.alias(x) for _, x in columns], *[F.col(c).cast(TOTAL).alias(f"last_{x}") for c, x in columns])
    totals = [x for _, x in columns] + [f"last_{x}" for _, x in columns]
    pairs = here.unionByName(past).groupBy("year", "product_id").agg(*[F.sum(x).cast(TOTAL).alias(x) for x in totals]).join(both, "year")
    sold = (F.col("Q") > 0) & (F.col("G") > 0) & (F.col("last_Q") > 0) & (F.col("last_G") > 0)
    q, g, n, last_q, last_g, last_n = (F.col(x).cast("double") for x in totals)
    volume, price = F.try_divide(q, last_q), F.try_divide(g, last_g)
    effects = {"volume_effect": F.when(sold, last_n * (volume - 1)), "price_effect": F.when(sold, last_n * (price - volume)),
               "discount_effect": F.when(sold, n - last_n * price), "range_effect": F.when(~sold, n - last_n)}
    return (pairs.join(products.select("product_id", "sub_category"), "product_id", "left").groupBy("year", "sub_category")
            .agg(_sum("N").alias("net_revenue"), _sum("last_N").alias("prior_revenue"),
                 *[F.round(F.coalesce(F.sum(value), F.lit(0.0)), 2).alias(name) for name, value in effects.items()]))


def recommend_products(fact: DataFrame, most: int = 5) -> DataFrame:
    """The `most` products that suit each customer best among those they never bought.

    Products are related if at least two customers bought both; their likeness is that number
    over the root of the product of their buyers. A candidate scores the likeness to all that the
    customer bought, which is summed up in blocks of candidates. The anonymous member stands for many people and is left out. The table of related
    products grows with the catalogue, not with the orders."""
    bought = staged(fact.where(F.col("customer_id") != MISSING_ID).select("customer_id", "product_id").distinct(), "bought")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    together = (bought.join(bought.select("customer_id", F.col("product_id").alias("other")), "customer_id").where("product_id < other")
                .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    likeness = F.col("n") / F.sqrt(F.col("a.buyers").cast("double") * F.col("b.buyers"))
    pairs = together.join(buyers.alias("a"), "product_id").join(buyers.select(F.col("product_id").alias("other"), "buyers").alias("b"), "other") \
        .select("product_id", "other", likeness.alias("likeness"))
    related = staged(pairs.union(pairs.select("other", "product_id", "likeness")), "related-products")
    scores = best_of_blocks(bought, related, most)
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")
