"""Jobs over a table folder: each takes a session and the folder holding the feed and
the stored warehouse tables, runs one report, check or load, and returns its result.

Jobs that write (landing, cleaning, loads, exports) write below a fresh run folder in
the cluster's shared work folder (`spark.checkpoint.dir`), never into the table folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import approx, cleaning, differences, dimensions, facts, marts, models, profiles, quality, versions
from ledgerlake.plans import maintenance, pipeline
from ledgerlake.plans.sales_summary import SalesSummary
from ledgerlake.plans.silver import SilverStore
from ledgerlake.plans.warehouse import Warehouse, build_warehouse
from ledgerlake.session import new_run_dir
from ledgerlake.sources import layers, tables
from ledgerlake.sources.bronze import RawZone, ingest_bronze


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: tables.stored_table(spark, folder, name) for name in schemas.TABLES}


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(tables.sales_feed(spark, folder))


def _stored_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned feed, stored for reports that read it more than once."""
    return layers.staged(_silver(spark, folder), "silver")


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_order_versions(_silver(spark, folder))


# --- cleaning ------------------------------------------------------------------------

def scan_raw_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.scan_raw_feed(tables.sales_feed(spark, folder))


def normalize_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.normalize_ids_map(tables.sales_feed(spark, folder))


def normalize_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.normalize_categories_map(tables.sales_feed(spark, folder))


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.parse_dates_map(tables.sales_feed(spark, folder))


def filter_valid_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.filter_valid_amounts_rows(tables.sales_feed(spark, folder))


def drop_exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.exact_duplicate_counts(tables.sales_feed(spark, folder))


def drop_undated_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.undated_per_file(tables.sales_feed(spark, folder))


def cleaning_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_row_counts(tables.sales_feed(spark, folder))


def clean_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver table (replacing any earlier one), log the row counts before and
    after cleaning, and return the stored silver rows."""
    run = new_run_dir(spark, "clean-sales")
    return pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run}/silver")


def silver_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver as headed CSV and read it back by name with declared types."""
    run = new_run_dir(spark, "silver-round-trip")
    layers.write_silver(_silver(spark, folder), f"{run}/silver", "csv")
    return layers.scan_silver(spark, f"{run}/silver", "csv")


def quarantine_rejected_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected rows with reasons to a quarantine table and return it."""
    run = new_run_dir(spark, "quarantine")
    path = layers.write_table(cleaning.quarantine_rejected_rows(tables.sales_feed(spark, folder)), f"{run}/quarantine")
    return spark.read.parquet(path)


def latest_order_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder)


# --- warehouse loads -----------------------------------------------------------------

def _append_members(spark: SparkSession, folder: str, name: str, new_members: Callable) -> DataFrame:
    """Append a dimension's new members to a warehouse on top of the stored one; returns them."""
    wh = Warehouse(spark, f"{new_run_dir(spark, name)}/warehouse", seed=folder)
    wh.write_load(name, new_members(_base(spark, folder), wh.read(name)), "feed")
    return wh.read_load(name, "feed")


def dim_customer_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return _append_members(spark, folder, "dim_customer", dimensions.dim_customer_load)


def dim_product_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return _append_members(spark, folder, "dim_product", dimensions.dim_product_load)


def dim_representative_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return _append_members(spark, folder, "dim_representative", dimensions.dim_representative_load)


def dim_time_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return _append_members(spark, folder, "dim_time", dimensions.dim_time_load)


def fact_order_build_job(spark: SparkSession, folder: str) -> DataFrame:
    base = layers.staged(_base(spark, folder), "newest-versions")
    stored = _stored(spark, folder)
    return facts.fact_order_build(
        base,
        products=stored["dim_product"].unionByName(dimensions.dim_product_load(base, stored["dim_product"])),
        reps=stored["dim_representative"].unionByName(
            dimensions.dim_representative_load(base, stored["dim_representative"])),
        calendar=stored["dim_time"].unionByName(dimensions.dim_time_load(base, stored["dim_time"])))


def build_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned feed on top of the stored warehouse; returns the appended facts."""
    run = new_run_dir(spark, "build-warehouse")
    wh = Warehouse(spark, f"{run}/warehouse", seed=folder)
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run}/silver")
    return build_warehouse(wh, silver, load_id="feed")


def load_batches_in_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery as its own batch in landing order; returns all appended facts."""
    run = new_run_dir(spark, "load-batches")
    wh = Warehouse(spark, f"{run}/warehouse", seed=folder)
    return pipeline.load_batches_in_order(wh, tables.sales_feed(spark, folder))


def load_new_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land, clean and load what the stored registry doesn't name yet; a row per delivery."""
    run = new_run_dir(spark, "new-deliveries")
    feed, landed = tables.sales_feed(spark, folder), tables.landed_files(spark, folder)
    wh = Warehouse(spark, f"{run}/warehouse", seed=folder)
    silver = SilverStore(wh, f"{run}/silver")
    earlier = feed.join(landed.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    silver.add(cleaning.clean_sales(earlier).withColumn("number", F.lit(0)), "earlier")
    return pipeline.load_new_deliveries(wh, RawZone(spark, f"{run}/raw", seed_registry=landed), silver, feed)


def restart_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after its dimension writes and half way into the fact write, then
    rerun with the same id; returns the whole fact afterwards."""
    run = new_run_dir(spark, "restart")
    wh = Warehouse(spark, f"{run}/warehouse", seed=folder)
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run}/silver")
    pipeline.interrupted_load(wh, silver, load_id="feed")
    build_warehouse(wh, silver, load_id="feed")
    return wh.orders()


def run_etl_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "etl")
    return pipeline.run_pipeline(spark, tables.sales_feed(spark, folder), tables.landed_files(spark, folder),
                                 run, seed=folder)


def export_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "export-gold")
    wh = Warehouse(spark, f"{run}/warehouse", seed=folder)
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run}/silver")
    build_warehouse(wh, silver, load_id="feed")
    return pipeline.export_warehouse(wh, f"{run}/gold")


def query_gold_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, name the relations, and ask in SQL what new and recurring customers bring."""
    run = new_run_dir(spark, "gold-views")
    wh = Warehouse(spark, f"{run}/warehouse", seed=folder)
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run}/silver")
    build_warehouse(wh, silver, load_id="feed")
    pipeline.register_views(spark, wh, silver)
    return spark.sql(pipeline.RECURRENCE_REVENUE_SQL)


def _warehouse_and_silver(spark: SparkSession, folder: str, job: str) -> tuple[Warehouse, DataFrame]:
    """A warehouse on top of the stored one, and the cleaned feed."""
    run = new_run_dir(spark, job)
    silver = pipeline.clean_to_silver(spark, tables.sales_feed(spark, folder), f"{run}/silver")
    return Warehouse(spark, f"{run}/warehouse", seed=folder), silver


def apply_order_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders brought up to date with later versions in the feed; returns the fact."""
    return maintenance.apply_order_corrections(*_warehouse_and_silver(spark, folder, "corrections"))


def refresh_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with each customer's newest attributes."""
    return maintenance.refresh_customers(*_warehouse_and_silver(spark, folder, "customers"))


def reclassify_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then bring products and their orders' costs up to date; returns the fact."""
    wh, silver = _warehouse_and_silver(spark, folder, "products")
    build_warehouse(wh, silver, load_id="feed")
    return maintenance.reclassify_products(wh, silver)


def maintain_sales_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum up the stored fact, correct and extend it from the feed, and bring the summary up to date."""
    wh, silver = _warehouse_and_silver(spark, folder, "sales-mart")
    summary = SalesSummary(wh, wh.path("sales_summary"))
    summary.start()
    maintenance.apply_order_corrections(wh, silver)
    build_warehouse(wh, silver, load_id="feed")
    summary.update()
    return summary.read()


def compare_order_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the feed loaded in one go (left) and delivery by delivery (right). Both loads
    start from the same cleaned rows."""
    run, feed = new_run_dir(spark, "two-facts"), tables.sales_feed(spark, folder)
    cleaned = pipeline.cleaned_deliveries(feed, f"{run}/cleaned")
    silver = cleaning.drop_exact_duplicates(cleaned.select(*schemas.SILVER_SCHEMA.fieldNames()))
    whole, stepwise = (Warehouse(spark, f"{run}/{name}", seed=folder) for name in ("one-load", "many-loads"))
    loaded = [(whole, build_warehouse(whole, silver, load_id="feed")),
              (stepwise, pipeline.load_batches_in_order(stepwise, feed, cleaned=cleaned))]
    return differences.fact_differences(*[differences.readable_fact(fact, wh.read("dim_representative"), wh.read("dim_time")) for wh, fact in loaded])


def repair_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then mend the warehouse's keys; returns the repaired fact."""
    wh, silver = _warehouse_and_silver(spark, folder, "repair")
    build_warehouse(wh, silver, load_id="feed")
    return maintenance.repair_warehouse(wh)


def ingest_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "ingest")
    zone = RawZone(spark, f"{run}/raw", seed_registry=tables.landed_files(spark, folder))
    return ingest_bronze(zone, tables.sales_feed(spark, folder))


# --- marts ---------------------------------------------------------------------------

def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return tables.gold_fact(spark, folder)


def _dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.stored_table(spark, folder, name)


def sales_kpis_job(spark, folder):
    return marts.sales_kpis(_gold(spark, folder))


def customer_recurrence_job(spark, folder):
    return marts.customer_recurrence(_gold(spark, folder))


def gold_totals_job(spark, folder):
    return marts.gold_totals(_gold(spark, folder))


def distinct_categories_job(spark, folder):
    return marts.distinct_categories(_dim(spark, folder, "dim_product"))


def top_categories_job(spark, folder):
    return marts.top_categories(_gold(spark, folder), _dim(spark, folder, "dim_product"))


def churn_retention_job(spark, folder):
    return marts.churn_retention(_dim(spark, folder, "dim_customer"))


def category_margins_job(spark, folder):
    return marts.category_margins(_gold(spark, folder), _dim(spark, folder, "dim_product"))


def revenue_bridge_job(spark, folder):
    return marts.revenue_bridge(_gold(spark, folder), _dim(spark, folder, "dim_time"), _dim(spark, folder, "dim_product"))


def recommend_products_job(spark, folder):
    return marts.recommend_products(_dim(spark, folder, "fact_order"))


def customer_lifetime_value_job(spark, folder):
    return marts.customer_lifetime_value(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def rfm_scores_job(spark, folder):
    return marts.rfm_scores(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def cohort_retention_job(spark, folder):
    return marts.cohort_retention(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def top_products_per_subcategory_job(spark, folder):
    return marts.top_products_per_subcategory(_gold(spark, folder), _dim(spark, folder, "dim_product"))


def running_daily_revenue_job(spark, folder):
    return marts.running_daily_revenue(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def year_over_year_growth_job(spark, folder):
    return marts.year_over_year_growth(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def region_segment_sales_job(spark, folder):
    return marts.region_segment_sales(_gold(spark, folder), _dim(spark, folder, "dim_customer"))


def customer_concentration_job(spark, folder):
    return marts.customer_concentration(_gold(spark, folder))


def discount_band_analysis_job(spark, folder):
    return marts.discount_band_analysis(_gold(spark, folder))


def churn_by_region_job(spark, folder):
    return marts.churn_by_region(_dim(spark, folder, "dim_customer"))


def new_vs_returning_monthly_job(spark, folder):
    return marts.new_vs_returning_monthly(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def monthly_sales_trend_job(spark, folder):
    return marts.monthly_sales_trend(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def revenue_by_channel_payment_job(spark, folder):
    return marts.revenue_by_channel_payment(_gold(spark, folder))


def rep_leaderboard_job(spark, folder):
    return marts.rep_leaderboard(_gold(spark, folder), _dim(spark, folder, "dim_representative"))


# --- checks and audits ---------------------------------------------------------------

def check_unique_keys_job(spark, folder):
    return quality.check_unique_keys(_stored(spark, folder), schemas.STORED_TABLE_FILES)


def check_foreign_keys_job(spark, folder):
    stored = _stored(spark, folder)
    return quality.check_foreign_keys(_gold(spark, folder),
                                      {k: v for k, v in stored.items() if k != "fact_order"})


def orphan_products_job(spark, folder):
    return quality.orphan_products(_dim(spark, folder, "fact_order"), _dim(spark, folder, "dim_product"))


def reconcile_order_count_job(spark, folder):
    return quality.reconcile_order_count(tables.sales_feed(spark, folder), _dim(spark, folder, "fact_order"))


def reconcile_revenue_job(spark, folder):
    return quality.reconcile_revenue(tables.sales_feed(spark, folder), _dim(spark, folder, "fact_order"))


def audit_gold_job(spark, folder):
    return quality.audit_gold(tables.sales_feed(spark, folder), _dim(spark, folder, "fact_order"),
                              _dim(spark, folder, "dim_product"))


def trace_order_outcomes_job(spark, folder):
    return quality.trace_order_outcomes(tables.sales_feed(spark, folder), _gold(spark, folder))


def fact_metric_drift_job(spark, folder):
    return quality.fact_metric_drift(_gold(spark, folder), _dim(spark, folder, "dim_product"))


def rep_name_variants_job(spark, folder):
    return quality.rep_name_variants(_dim(spark, folder, "dim_representative"), _gold(spark, folder))


def orders_dropped_without_rep_job(spark, folder):
    return quality.orders_dropped_without_rep(_base(spark, folder))


def resent_stored_orders_job(spark, folder):
    return quality.resent_stored_orders(_base(spark, folder), _gold(spark, folder))


# --- feed profiles -------------------------------------------------------------------

def file_quality_report_job(spark, folder):
    return profiles.file_quality_report(tables.sales_feed(spark, folder))


def late_arrivals_job(spark, folder):
    return profiles.late_arrivals(tables.sales_feed(spark, folder))


def column_null_profile_job(spark, folder):
    return profiles.column_null_profile(tables.sales_feed(spark, folder))


def revenue_as_known_job(spark, folder):
    return profiles.revenue_as_known(tables.sales_feed(spark, folder))


def order_version_history_job(spark, folder):
    return profiles.order_version_history(_silver(spark, folder))


def redelivered_files_job(spark, folder):
    return profiles.redelivered_files(tables.sales_feed(spark, folder))


def customer_attribute_conflicts_job(spark, folder):
    return profiles.customer_attribute_conflicts(layers.staged(_base(spark, folder), "newest-versions"))


def customer_history_scd2_job(spark, folder):
    return profiles.customer_history_scd2(_silver(spark, folder))


def hot_customer_share_job(spark, folder):
    return profiles.hot_customer_share(_stored_silver(spark, folder))


def product_basket_pairs_job(spark, folder):
    return profiles.product_basket_pairs(_stored_silver(spark, folder))


# --- estimates -----------------------------------------------------------------------

def approx_distinct_customers_monthly_job(spark, folder):
    return approx.approx_distinct_customers_monthly(_silver(spark, folder))


def approx_ticket_quantiles_job(spark, folder):
    return approx.approx_ticket_quantiles(_gold(spark, folder), _dim(spark, folder, "dim_product"))


def approx_top_products_job(spark, folder):
    return approx.approx_top_products(_stored_silver(spark, folder))


def sampled_revenue_estimate_job(spark, folder):
    return approx.sampled_revenue_estimate(_gold(spark, folder))


# --- models --------------------------------------------------------------------------

def churn_classifier_job(spark, folder):
    return models.churn_classifier(_dim(spark, folder, "dim_customer"), _gold(spark, folder), _dim(spark, folder, "dim_time"))


def customer_kmeans_segments_job(spark, folder):
    return models.customer_kmeans_segments(_gold(spark, folder), _dim(spark, folder, "dim_time"))


def monthly_demand_forecast_job(spark, folder):
    return models.monthly_demand_forecast(_gold(spark, folder), _dim(spark, folder, "dim_product"),
                                          _dim(spark, folder, "dim_time"))


def order_anomaly_scores_job(spark, folder):
    return models.order_anomaly_scores(_gold(spark, folder), _dim(spark, folder, "dim_product"))
