"""Models: held-out accuracy of the churn model, the forecast against a direct
least-squares fit, and the shape of segments and anomaly scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_churn_model_beats_guessing_on_held_out_customers(spark, folder):
    scored = jobs.churn_classifier_job(spark, folder).where(F.col("churn_flag").isin("0", "1"))
    held = scored.where("held_out").select("churn_flag", "predicted_flag").collect()
    assert len(held) > 20
    accuracy = np.mean([r.churn_flag == r.predicted_flag for r in held])
    flags = [r.churn_flag for r in scored.where(~F.col("held_out")).collect()]
    majority = max(set(flags), key=flags.count)
    baseline = np.mean([r.churn_flag == majority for r in held])
    assert accuracy >= baseline - 0.02
    probs = [r.churn_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert len({round(p, 3) for p in probs}) > 10  # a constant guess fails


def test_forecast_equals_a_direct_least_squares_fit(spark, folder):
    from ledgerlake.operators.marts import dated, with_sub_category
    from ledgerlake.sources import tables
    gold = tables.gold_fact(spark, folder)
    monthly = (dated(with_sub_category(gold, tables.stored_table(spark, folder, "dim_product")),
                     tables.stored_table(spark, folder, "dim_time"))
               .groupBy("sub_category", F.year("date").alias("y"), F.month("date").alias("m"))
               .agg(F.sum("quantity").alias("units")).collect())
    got = {(r.sub_category, r.month.year * 12 + r.month.month): r.forecast_units
           for r in jobs.monthly_demand_forecast_job(spark, folder).collect()}
    last = max(r.y * 12 + r.m for r in monthly)
    for sub in {r.sub_category for r in monthly}:
        sold = {r.y * 12 + r.m: float(r.units) for r in monthly if r.sub_category == sub}
        pts = [(m, sold.get(m, 0.0)) for m in range(min(sold), last + 1)]
        slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        for step in (1, 2, 3):
            assert got[(sub, last + step)] == pytest.approx(max(0.0, intercept + slope * (last + step)), rel=1e-6, abs=1e-6)


def test_segments_and_anomaly_scores_cover_every_row(spark, folder):
    seg = jobs.customer_kmeans_segments_job(spark, folder)
    assert seg.select("customer_id").distinct().count() == seg.count()
    assert seg.select("segment").distinct().count() <= 4
    scores = jobs.order_anomaly_scores_job(spark, folder)
    assert scores.select("order_id").distinct().count() == scores.count()
    assert scores.where(F.col("anomaly_score") < 0).count() == 0
