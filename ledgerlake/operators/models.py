"""Models over the warehouse: churn prediction, behavioural segments, demand forecast
and order anomaly scores.

Features are built with DataFrame aggregations (one row per customer, order or
sub-category month); models are Spark ML estimators, trained and applied as
distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.marts import dated, with_sub_category
from ledgerlake.session import new_run_dir

CUSTOMER_FEATURES = ["orders", "net_revenue", "avg_ticket", "avg_discount", "recency_days", "tenure_days"]
PROFILE_LABELS = ["customer_segment", "customer_type", "region"]
PROFILE_DAYS = ["days_since_first", "days_since_last"]


def customer_features(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order-history features per customer, as of the latest order date of the fact."""
    rows = dated(gold, calendar)
    as_of = rows.select(F.max("date")).scalar()
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum("net_revenue").cast("double").alias("net_revenue"),
        (F.sum("net_revenue").cast("double") / F.count(F.lit(1))).alias("avg_ticket"),
        F.avg(F.col("discount_pct").cast("double")).alias("avg_discount"),
        F.datediff(as_of, F.max("date")).cast("double").alias("recency_days"),
        F.datediff(F.max("date"), F.min("date")).cast("double").alias("tenure_days"))


def holdout_flag(key: str, share: float = 0.2, seed: int = 7) -> F.Column:
    """A repeatable split by a seeded hash of the key: True for the held-out share."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1000)) < int(share * 1000)


def churn_classifier(customers: DataFrame, gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Logistic regression of the stored churn flag on order history and profile (segment,
    type, region and purchase dates), trained on 80 % of the customers with a known flag; every customer with orders gets a probability,
    and `held_out` marks those the model did not see (for accuracy checks)."""
    as_of = F.lit(dated(gold, calendar).select(F.max("date").alias("d")).first()["d"])
    profile = customers.select(
        "customer_id", "churn_flag", *[F.coalesce(c, F.lit("Nan")).alias(c) for c in PROFILE_LABELS],
        F.datediff(as_of, "first_purchase_date").cast("double").alias("days_since_first"),
        F.datediff(as_of, "last_purchase_date").cast("double").alias("days_since_last"))
    feats = customer_features(gold, calendar).join(profile, "customer_id", "left").na.fill("Nan", PROFILE_LABELS) \
        .na.fill(0.0, [*CUSTOMER_FEATURES, *PROFILE_DAYS])
    labelled = feats.withColumn("label", F.when(F.col("churn_flag") == "1", 1.0)
                                .when(F.col("churn_flag") == "0", 0.0))
    labelled = labelled.withColumn("held_out", holdout_flag("customer_id"))
    codes = [f"{c}_code" for c in PROFILE_LABELS]
    flags = [f"{c}_flags" for c in PROFILE_LABELS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=PROFILE_LABELS, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*CUSTOMER_FEATURES, *PROFILE_DAYS, *flags], outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(labelled.where(F.col("label").isNotNull() & ~F.col("held_out")))
    # A fitted model holds on to its training session; the stored one can be sent to tasks.
    path = f"{new_run_dir(gold.sparkSession, 'churn-model')}/model"
    model.save(path)
    scored = PipelineModel.load(path).transform(labelled)
    return scored.select(
        "customer_id", "churn_flag", vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").cast("string").alias("predicted_flag"), "held_out")


def customer_kmeans_segments(gold: DataFrame, calendar: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means segments of customers by order frequency, spend (log scale) and discount
    use, on standardised features."""
    feats = (customer_features(gold, calendar)
             .withColumn("log_spend", F.log1p(F.greatest(F.col("net_revenue"), F.lit(0.0))))
             .na.fill(0.0, ["avg_discount"]))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["orders", "log_spend", "avg_discount"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int").alias("segment"),
        "orders", "net_revenue", "avg_discount")


def monthly_demand_forecast(gold: DataFrame, products: DataFrame, calendar: DataFrame,
                            horizon: int = 3) -> DataFrame:
    """Units per sub-category for the `horizon` months after the last month of the fact,
    from a least-squares linear trend per sub-category (regr_slope / regr_intercept
    aggregates over one row per sub-category month), floored at 0. From a sub-category's
    first sale on, months without sales count as 0."""
    sold = (dated(with_sub_category(gold, products), calendar)
               .groupBy("sub_category", F.trunc("date", "month").alias("month"))
               .agg(F.sum("quantity").cast("double").alias("units")))
    last = F.lit(sold.select(F.max("month").alias("m")).first()["m"])
    months = sold.groupBy("sub_category").agg(F.min("month").alias("first")) \
        .select("sub_category", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    monthly = months.join(sold, ["sub_category", "month"], "left").na.fill(0.0, ["units"])
    t = (F.year("month") * 12 + F.month("month")).cast("double")
    fits = monthly.withColumn("t", t).groupBy("sub_category").agg(
        F.regr_slope("units", "t").alias("slope"), F.regr_intercept("units", "t").alias("intercept"),
        F.avg("units").alias("mean_units"), F.max("month").alias("last_month"), F.max("t").alias("last_t"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return (fits.select("*", steps.alias("step"))
            .select("sub_category",
                    F.add_months("last_month", F.col("step")).alias("month"),
                    F.greatest(F.lit(0.0), F.coalesce(F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step")),
                                                      F.col("mean_units"))).alias("forecast_units")))


# A product's or customer's orders are dealt to this many tasks when they meet its medians.
SHARES = 16


def order_anomaly_scores(gold: DataFrame, products: DataFrame) -> DataFrame:
    """Robust z-scores of each order's quantity, unit price and discount against its
    product's and its customer's orders (median and median absolute deviation from
    approximate quantile summaries); the anomaly score is the largest absolute one. Where
    most orders share one value, the mean absolute deviation is the spread instead."""
    rows = with_sub_category(gold, products).select(
        "order_id", "product_id", "customer_id",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.pmod(F.xxhash64("order_id"), F.lit(SHARES)).cast("int").alias("_share"))
    measures = ["quantity", "unit_price", "discount_pct"]

    def for_each_share(per_key: DataFrame) -> DataFrame:
        return per_key.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))

    def robust_z(df: DataFrame, key: str) -> DataFrame:
        med = df.groupBy(key).agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"_med_{m}") for m in measures])
        dev = df.join(for_each_share(med), [key, "_share"]).groupBy(key).agg(
            *[F.first(f"_med_{m}").alias(f"_med_{m}") for m in measures],
            *[F.percentile_approx(F.abs(F.col(m) - F.col(f"_med_{m}")), 0.5, 1000).alias(f"_mad_{m}") for m in measures],
            *[F.avg(F.abs(F.col(m) - F.col(f"_med_{m}"))).alias(f"_mean_{m}") for m in measures])
        z = df.join(for_each_share(dev), [key, "_share"])
        for m in measures:
            spread = F.when(F.col(f"_mad_{m}") > 0, F.col(f"_mad_{m}") * 1.4826) \
                .when(F.col(f"_mean_{m}") > 0, F.col(f"_mean_{m}") * 1.2533)
            z = z.withColumn(f"z_{m}_{key.split('_')[0]}",
                             F.coalesce((F.col(m) - F.col(f"_med_{m}")) / spread, F.lit(0.0)))
        return z.drop(*[c for c in z.columns if c.startswith(("_med_", "_mad_", "_mean_"))])

    scored = robust_z(robust_z(rows, "product_id"), "customer_id")
    zs = [c for c in scored.columns if c.startswith("z_")]
    return scored.select("order_id", "product_id", "customer_id", *zs,
                         F.greatest(*[F.abs(F.col(c)) for c in zs]).alias("anomaly_score"))
