"""The whole data-quality profile in one run.

Every profile job runs against the same landed tables and writes its result set to the
store under ``profiles/<name>``; the returned table lists each result set with its
row count and location, so a report can pick them up.

The profile jobs are independent, so several are submitted at once from a small thread
pool (Spark runs jobs from several threads side by side); each job still scans only the
columns it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans import catalog, kiosk, orders, payments, quality, reconcile, swipes, validation
from feedwright.sinks.store import TableStore

# Result sets of the full profile, in the order a report presents them.
PROFILE_JOBS = {
    "table_row_counts": catalog.table_row_counts,
    "table_inventory": catalog.table_inventory,
    "column_inventory": catalog.column_inventory,
    "validation_summary": validation.validation_summary,
    "orders_basic_stats": orders.orders_basic_stats,
    "orders_amount_stats": orders.orders_amount_stats,
    "amount_quantiles": orders.amount_quantiles,
    "orders_null_profile": orders.orders_null_profile,
    "date_format_profile": orders.date_format_profile,
    "column_null_rate": orders.column_null_rate,
    "venue_spellings": orders.venue_spellings,
    "duplicate_order_ids": orders.duplicate_order_ids,
    "venue_master_check": orders.venue_master_check,
    "business_rule_violations": orders.business_rule_violations,
    "kiosk_basic_stats": kiosk.kiosk_basic_stats,
    "kiosk_amount_stats": kiosk.kiosk_amount_stats,
    "kiosk_null_profile": kiosk.kiosk_null_profile,
    "kiosk_daily_activity": kiosk.kiosk_daily_activity,
    "kiosk_venue_share": kiosk.kiosk_venue_share,
    "kiosk_hourly_share": kiosk.kiosk_hourly_share,
    "kiosk_master_check": kiosk.kiosk_master_check,
    "payments_basic_stats": payments.payments_basic_stats,
    "payments_amount_stats": payments.payments_amount_stats,
    "payments_type_share": payments.payments_type_share,
    "payments_metadata_coverage": payments.payments_metadata_coverage,
    "payments_multi_event_orders": payments.payments_multi_event_orders,
    "orphan_payments": payments.orphan_payments,
    "swipes_basic_stats": swipes.swipes_basic_stats,
    "swipes_by_plan": swipes.swipes_by_plan,
    "swipes_by_date": swipes.swipes_by_date,
    "swipes_null_profile": swipes.swipes_null_profile,
    "plan_master_check": swipes.plan_master_check,
    "swipe_date_gaps": swipes.swipe_date_gaps,
    "completeness_score": quality.completeness_score,
    "uniqueness_score": quality.uniqueness_score,
    "column_unique_test": quality.column_unique_test,
    "column_not_null_test": quality.column_not_null_test,
    "freshness": reconcile.freshness,
    "revenue_reconciliation": reconcile.revenue_reconciliation,
    "daily_volume": reconcile.daily_volume,
}


# Profile jobs submitted at the same time; a session may change it.
PARALLEL_JOBS_CONF = "feedwright.profile.parallelJobs"
DEFAULT_PARALLEL_JOBS = 4


def profile_feeds(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run every profile job, write each result set, and list them with their row counts."""
    store = store or TableStore.for_run(spark, "profile-feeds")
    workers = int(spark.conf.get(PARALLEL_JOBS_CONF, None) or DEFAULT_PARALLEL_JOBS)

    def run(item):
        name, job = item
        written = store.overwrite(job(spark, data_dir), f"profiles/{name}")
        return written.agg(
            F.lit(name).alias("profile_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(store.path(f"profiles/{name}")).alias("location"),
        )

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        rows = list(pool.map(run, PROFILE_JOBS.items()))
    listed = rows[0]
    for row in rows[1:]:
        listed = listed.unionByName(row)
    return listed
