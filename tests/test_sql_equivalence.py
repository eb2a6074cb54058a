"""Every query with an SQL statement returns the same rows as DuckDB running that statement.

The SQL states each report independently (the lifecycle stage, for example,
as running counts over an ordered window), and the comparison runs on the
smallest tables and on the small copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from subsight.plans import (
    cohorts, conversions, conversions_sql, marketing, marketing_sql, payers, payments, payments_sql, reconciliation, report_book,
    store, subscribers,
)
from subsight.sources import analytics, exports, exports_sql, notes
from subsight.sources import store as store_source
from tests.compare import assert_same

CASES = [
    (conversions, conversions_sql, [
        "payment_stages", "payment_stages_promo_or_primary", "payment_stages_first_autopay",
        "weekly_conversions", "monthly_conversions", "payment_trackers", "tracker_revenue",
        "monthly_attributed_conversions", "monthly_attributed_conversions_first_autopay",
        "monthly_tracker_conversions", "monthly_tracker_conversions_first_autopay",
        "monthly_tracker_repeats", "monthly_tracker_repeats_first_autopay",
        "weekly_attributed_conversions", "weekly_tracker_conversions", "weekly_tracker_repeats",
        "weekly_repeat_details", "residual_payments", "residual_monthly_stats", "tracker_stage_revenue",
        "weekly_stage_summary", "subscription_lifecycle", "promo_cohort_conversion",
        "attribution_coverage", "exclusion_impact"]),
    (notes, conversions_sql, ["exclusion_pairs"]),
    (cohorts, cohorts, ["tracker_cohort_value"]),
    (report_book, report_book, ["tracker_report_book"]),
    (subscribers, subscribers, ["subscription_breaks", "subscriber_movement"]),
    (payers, payers, ["revenue_subtotals", "monthly_payer_overlap", "payer_identities"]),
    (reconciliation, reconciliation, ["payment_store_reconciliation"]),
    (payments, payments_sql, [
        "install_attribution_map", "payment_quality_report", "duplicate_payments", "late_payments",
        "decline_summary", "refund_summary", "shared_devices", "package_name_history", "payment_ledger"]),
    (exports, exports_sql, ["payment_export_ingest", "export_control_totals"]),
    (analytics, marketing_sql, ["analytics_report_rows", "analytics_report_totals", "fetch_status_report"]),
    (marketing, marketing_sql, [
        "install_split", "visitor_split", "site_totals", "daily_kpi", "daily_kpi_upsert", "kpi_ratios", "kpi_metric_cells_upsert",
        "daily_kpi_job", "kpi_backfill", "campaign_daily", "push_impressions", "campaign_stats",
        "campaign_stats_merge", "campaign_week_job", "campaign_weekly_totals"]),
    (store_source, marketing_sql, ["store_performance_daily"]),
    (store, marketing_sql, ["store_conversion_sync", "store_conversion_weekly", "organic_share_daily"]),
]

PARAMS = [(m, q, n) for m, q, names in CASES for n in names]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module,sql_module,name", PARAMS, ids=[n for _, _, n in PARAMS])
def test_matches_sql_statement(spark, request, folder, module, sql_module, name):
    root = request.getfixturevalue(folder)
    df = getattr(module, f"run_{name}")(spark, root)
    sql = getattr(sql_module, f"{name.upper()}_SQL")
    assert_same(df, sql, root)
