"""Payment-conversion reports.

Every report starts from one row per ``payment_id`` (the row of the first
export file in text order), classifies the *whole* history of each
subscription, and only then filters by stage or period: a payment's stage
depends on everything its subscription did before, so a period filter applied
first would mislabel renewals.

Pure functions take DataFrames; ``run_*`` functions read the tables from a
folder and apply the defaults of the scheduled reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.functions import dates as D
from subsight.functions.text import app_suffix, payment_label, user_label
from subsight.operators.attribution import (
    attribute_all, attribute_first, expand_copies, install_map,
)
from subsight.operators.dedup import keep_first
from subsight.operators.distinct import approx_distinct
from subsight.operators.stages import classify_by_rules, classify_payments
from subsight.sources.notes import exclusion_pairs
from subsight.tables import read_table

#: Lower-cased status of a successful payment (compared without trimming).
SUCCESS = "успешно"

STAGE_COLUMNS = ("payment_id", "email", "package_id", "package", "device_id", "paid_at", "amount")

#: Tells apart rows of one payment within one export file: the smallest by these columns stands for it.
PAYMENT_ORDER = ("amount", "status", "paid_at", "package_id", "package", "email", "device_id", "payment_type", "promo")

MONEY = "decimal(28,2)"


# --------------------------------------------------------------------------- inputs

def one_per_payment(payments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per payment_id: the row of the first export file in text order.

    Differing rows of one id within one file are told apart by PAYMENT_ORDER
    (nulls first), then by the remaining columns. With ``columns`` the result
    has payment_id and these; of PAYMENT_ORDER it then reads only what decides
    their values.
    """
    if columns is None:
        return keep_first(payments, ["payment_id"], ["export_file", *PAYMENT_ORDER])
    rest = [c for c in columns if c not in PAYMENT_ORDER]
    depth = len(PAYMENT_ORDER) if rest else max(PAYMENT_ORDER.index(c) for c in columns) + 1
    order = ["export_file", *PAYMENT_ORDER[:depth]]
    return keep_first(payments.select("payment_id", *order, *rest), ["payment_id"], order).select("payment_id", *columns)


def unique_payments(payments: DataFrame, columns: Sequence[str], unique: bool = False) -> DataFrame:
    """payment_id and ``columns`` of ``payments`` if already one row per id (``unique``), else of :func:`one_per_payment`."""
    return payments.select("payment_id", *columns) if unique else one_per_payment(payments, columns)


def successful_payments(payments: DataFrame, keep_null_package: bool = False, unique: bool = False) -> DataFrame:
    """Deduplicated payments with status ``успешно`` (any case) and an e-mail."""
    ok = (F.lower("status") == SUCCESS) & F.col("email").isNotNull()
    if not keep_null_package:
        ok = ok & F.col("package_id").isNotNull()
    return unique_payments(payments, PAYMENT_ORDER, unique).filter(ok)


def payment_stages(payments: DataFrame, rule: str = "after_promo", materialize: bool = True,
                   unique: bool = False) -> DataFrame:
    """Every successful payment with its lifecycle ``stage`` under ``rule``.

    The classifier reads the deduplicated payments more than once (for each
    per-subscription minimum and for the rows themselves). With
    ``materialize`` they are computed once and written once to the session's
    shared folder, so the dedup shuffle is not repeated per branch and the
    lineage a lost executor would replay stops there.
    """
    ok = successful_payments(payments, unique=unique).select(*STAGE_COLUMNS, "payment_type", "promo")
    if materialize:
        ok = session.materialize(ok, "successful_payments")
    return classify_payments(ok, rule).select(*STAGE_COLUMNS, "stage")


def payment_stages_by_rules(payments: DataFrame, rules: Mapping[str, str], unique: bool = False) -> DataFrame:
    """Every successful payment with its stage under several rules, one column for each entry of ``rules``."""
    return classify_by_rules(successful_payments(payments, unique=unique), rules, STAGE_COLUMNS)


def with_month(df: DataFrame, ts: str = "paid_at") -> DataFrame:
    return df.withColumn("year", D.year(ts)).withColumn("month", D.month(ts))


def with_iso_week(df: DataFrame, ts: str = "paid_at") -> DataFrame:
    return df.withColumn("iso_year", D.iso_year(ts)).withColumn("iso_week", D.iso_week(ts))


# --------------------------------------------------------------------------- builders

def label_report(rows: DataFrame, keys: Sequence[str], label: Column,
                 list_col: str, count_col: str) -> DataFrame:
    """Per group: sorted distinct labels, their number and a grand total.

    Labels are made distinct by a shuffle on (group, label) first, so the
    final step per group only concatenates distinct values. The grand total is
    the sum of the per-group counts (not a global distinct count), attached
    as a scalar subquery. The report is written to the shared folder first
    (this runs a job), so the subquery reads the finished report instead of
    recomputing it.
    """
    keys = list(keys)
    distinct = rows.select(*keys, label.alias("_label")).distinct()
    report = distinct.groupBy(*keys).agg(
        F.array_sort(F.collect_list("_label")).alias(list_col),
        F.count(F.lit(1)).alias(count_col),
    )
    report = session.materialize(report, "label_report")
    total = report.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("long")).scalar()
    return report.withColumn("grand_total", total)


def stats_report(rows: DataFrame, keys: Sequence[str], *, revenue: Column | None = None,
                 count: Column | None = None, count_name: str = "payments",
                 distinct: str | None = None, distinct_name: str = "payers") -> DataFrame:
    """Per group: revenue sum, a row count and/or a distinct count of one column."""
    aggs = []
    if revenue is not None:
        aggs.append(F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY).alias("revenue"))
    if count is not None:
        aggs.append(F.sum(count).cast("long").alias(count_name))
    if distinct is not None:
        aggs.append(F.count_distinct(distinct).alias(distinct_name))
    return rows.groupBy(*keys).agg(*aggs)


def _weekly_bounds(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", D.week_start("paid_at"))


# --------------------------------------------------------------------------- reports

def weekly_conversions(staged: DataFrame) -> DataFrame:
    """Per ISO week and package text: distinct ``email — device`` of full rows."""
    full = _weekly_bounds(with_iso_week(staged.filter((F.col("stage") == "full") & F.col("paid_at").isNotNull())))
    rep = label_report(full, ["iso_year", "iso_week", "package", "week_start"],
                       user_label("email", "device_id"), "users", "n_users")
    return rep.select("iso_year", "iso_week", "package", "week_start",
                      F.date_add("week_start", 6).alias("week_end"), "users", "n_users", "grand_total")


def monthly_conversions(staged: DataFrame) -> DataFrame:
    """Per calendar month and package text: distinct ``email — device`` of full rows."""
    full = with_month(staged.filter((F.col("stage") == "full") & F.col("paid_at").isNotNull()))
    rep = label_report(full, ["year", "month", "package"], user_label("email", "device_id"), "users", "n_users")
    return rep.select("year", "month", "package", "users", "n_users", "grand_total")


def payment_trackers(payments: DataFrame, installs: DataFrame, unique: bool = False) -> DataFrame:
    """Every payment (no status filter) whose device has an install, with the first install's tracker."""
    one = unique_payments(payments, ["amount", "package", "device_id"], unique)
    return attribute_first(one, installs, tracker_col="tracker_name", fill=None, how="inner") \
        .select("payment_id", "amount", "package", "device_id", "tracker_name")


def tracker_revenue(payments: DataFrame, installs: DataFrame, unique: bool = False) -> DataFrame:
    """Revenue and payment count per tracker over matched payments; null trackers drop out."""
    rows = payment_trackers(payments, installs, unique).filter(F.col("tracker_name").isNotNull())
    return stats_report(rows, ["tracker_name"], revenue=F.col("amount"), count=F.lit(1))


def _attributed(staged: DataFrame, installs: DataFrame, stage: str, dedup: bool) -> DataFrame:
    rows = staged.filter(F.col("stage") == stage)
    if dedup:
        return attribute_first(rows, installs).withColumn("copies", F.lit(1).cast("long"))
    return attribute_all(rows, installs)


def monthly_attributed_conversions(staged: DataFrame, installs: DataFrame, dedup: bool = True) -> DataFrame:
    """Per month and package text: distinct attributed labels of full rows."""
    rows = with_month(_attributed(staged, installs, "full", dedup).filter(F.col("paid_at").isNotNull()))
    label = payment_label("email", "device_id", "tracker", "amount")
    rep = label_report(rows, ["year", "month", "package"], label, "labels", "n_labels")
    return rep.select("year", "month", "package", "labels", "n_labels", "grand_total")


def weekly_attributed_conversions(staged: DataFrame, installs: DataFrame, dedup: bool = False) -> DataFrame:
    """Per ISO week and package text: distinct attributed labels of full rows."""
    rows = _weekly_bounds(with_iso_week(
        _attributed(staged, installs, "full", dedup).filter(F.col("paid_at").isNotNull())))
    label = payment_label("email", "device_id", "tracker", "amount")
    rep = label_report(rows, ["iso_year", "iso_week", "package", "week_start"], label, "labels", "n_labels")
    return rep.select("iso_year", "iso_week", "package", "week_start",
                      F.date_add("week_start", 6).alias("week_end"), "labels", "n_labels", "grand_total")


def monthly_tracker_conversions(staged: DataFrame, installs: DataFrame, dedup: bool = True) -> DataFrame:
    """Per month and tracker: revenue of full rows (weighted by install copies) and distinct payers."""
    rows = with_month(_attributed(staged, installs, "full", dedup).filter(F.col("paid_at").isNotNull()))
    rep = stats_report(rows, ["year", "month", "tracker"], revenue=F.col("amount") * F.col("copies"),
                       distinct="email", distinct_name="payers")
    return rep.select("year", "month", "tracker", "revenue", "payers")


def monthly_tracker_repeats(staged: DataFrame, installs: DataFrame, dedup: bool = True) -> DataFrame:
    """Per month and tracker: revenue and row count of repeat (renewal) rows."""
    rows = with_month(_attributed(staged, installs, "repeat", dedup).filter(F.col("paid_at").isNotNull()))
    rep = stats_report(rows, ["year", "month", "tracker"], revenue=F.col("amount") * F.col("copies"),
                       count=F.col("copies"), count_name="payments")
    return rep.select("year", "month", "tracker", "revenue", "payments")


def weekly_tracker_conversions(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Per ISO week and tracker: full rows, each distinct label counted once over all weeks.

    The label has no package or date, so the kept row is the first ordered by
    package_id, paid_at (nulls last) and payment_id.
    """
    rows = attribute_all(staged.filter(F.col("stage") == "full"), installs).drop("copies")
    rows = rows.withColumn("_paid_null", F.col("paid_at").isNull())
    kept = keep_first(rows, ["email", "device_id", "tracker", "amount"],
                      ["package_id", "_paid_null", "paid_at", "payment_id"])
    kept = with_iso_week(kept.filter(F.col("paid_at").isNotNull()))
    rep = stats_report(kept, ["iso_year", "iso_week", "tracker"], revenue=F.col("amount"),
                       count=F.lit(1), count_name="conversions")
    return rep.select("iso_year", "iso_week", "tracker", "revenue", "conversions")


def weekly_tracker_repeats(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Per ISO week and tracker: renewals, each label (email, device, tracker, amount) once per week."""
    rows = with_iso_week(attribute_all(staged.filter(F.col("stage") == "repeat"), installs)
                         .filter(F.col("paid_at").isNotNull()))
    kept = rows.select("iso_year", "iso_week", "email", "device_id", "tracker", "amount").distinct()
    rep = stats_report(kept, ["iso_year", "iso_week", "tracker"], revenue=F.col("amount"),
                       count=F.lit(1), count_name="renewals")
    return rep.select("iso_year", "iso_week", "tracker", "revenue", "renewals")


def weekly_repeat_details(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Every renewal row (one per matching install row) with the number of such rows in its ISO week.

    The attributed renewals are written once, then read for the weekly numbers
    and for the rows.
    """
    rows = session.materialize(with_iso_week(attribute_all(staged.filter(F.col("stage") == "repeat"), installs)
                                             .filter(F.col("paid_at").isNotNull())), "renewals")
    per_week = rows.groupBy("iso_year", "iso_week").agg(F.sum("copies").cast("long").alias("week_rows"))
    # The calendar bounds the number of weeks.
    out = expand_copies(rows.join(F.broadcast(per_week), ["iso_year", "iso_week"]))
    return out.select("payment_id", "email", "device_id", "tracker", "amount", "paid_at",
                      "iso_year", "iso_week", "week_rows")


def residual_payments(payments: DataFrame, installs: DataFrame, pairs: DataFrame, unique: bool = False) -> DataFrame:
    """Payments not on the test-account list, one row per matching install row.

    No status filter and no classification. The tracker is the install's, else
    the app name after its vertical bar, else null.
    """
    one = unique_payments(payments, ["email", "device_id", "paid_at", "amount", "app"], unique)
    kept = one.join(pairs.select("email", "device_id"), ["email", "device_id"], "left_anti")
    rows = attribute_all(kept, installs, tracker_col="_install_tracker", fill=None)
    rows = rows.withColumn("tracker", F.coalesce(F.col("_install_tracker"), app_suffix("app")))
    rows = rows.withColumn("label", payment_label("email", "device_id", "tracker", "amount"))
    return rows.select("payment_id", "email", "device_id", "paid_at", "amount", "tracker", "label", "copies")


def residual_monthly_stats(residual: DataFrame) -> DataFrame:
    """Per month and tracker of residual rows: distinct e-mails and revenue (fan-out counted)."""
    rows = with_month(residual.filter(F.col("paid_at").isNotNull() & F.col("tracker").isNotNull()))
    rep = stats_report(rows, ["year", "month", "tracker"], revenue=F.col("amount") * F.col("copies"),
                       distinct="email", distinct_name="users")
    return rep.select("year", "month", "tracker", "users", "revenue")


def tracker_stage_revenue(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Per month, tracker (first install) and stage: payments, revenue and distinct payers."""
    rows = with_month(attribute_first(staged, installs).filter(F.col("paid_at").isNotNull()))
    rep = stats_report(rows, ["year", "month", "tracker", "stage"], revenue=F.col("amount"),
                       count=F.lit(1), distinct="email")
    return rep.select("year", "month", "tracker", "stage", "payments", "revenue", "payers")


def weekly_stage_summary(staged: DataFrame) -> DataFrame:
    """Per ISO week, package_id and stage: payments, revenue and distinct payers."""
    rows = with_iso_week(staged.filter(F.col("paid_at").isNotNull()))
    rep = stats_report(rows, ["iso_year", "iso_week", "package_id", "stage"], revenue=F.col("amount"),
                       count=F.lit(1), distinct="email")
    return rep.select("iso_year", "iso_week", "package_id", "stage", "payments", "revenue", "payers")


def subscription_lifecycle(staged: DataFrame) -> DataFrame:
    """One row per subscription: start, first promo, conversion and renewals."""
    s = F.col("stage")
    return staged.groupBy("email", "package_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
        F.min(F.when(s == "promo", F.col("paid_at"))).alias("first_promo_at"),
        F.max(F.when(s == "full", F.col("paid_at"))).alias("full_at"),
        F.count(F.when(s == "repeat", F.lit(1))).alias("renewals"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.max(s == "full").alias("converted"),
    )


def promo_cohort_conversion(lifecycle: DataFrame) -> DataFrame:
    """Per month of first promo: promo subscriptions and how many converted."""
    rows = lifecycle.filter(F.col("first_promo_at").isNotNull())
    rows = rows.withColumn("year", D.year("first_promo_at")).withColumn("month", D.month("first_promo_at"))
    rep = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count(F.when(F.col("converted"), F.lit(1))).alias("converted"),
    )
    return rep.withColumn("rate", F.col("converted") / F.col("subscriptions"))


def attribution_coverage(payments: DataFrame, installs: DataFrame) -> DataFrame:
    """Per month: successful payments and revenue, and the share matched to an install."""
    ok = successful_payments(payments, keep_null_package=True).filter(F.col("paid_at").isNotNull())
    profiles = install_map(installs).select(F.col("profile_id").alias("_pid"), F.lit(True).alias("_matched"))
    rows = with_month(ok.join(profiles, ok["device_id"] == profiles["_pid"], "left"))
    m = F.coalesce(F.col("_matched"), F.lit(False))
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.when(m, F.lit(1))).alias("matched"),
        F.coalesce(F.sum(F.when(m, F.col("amount"))), F.lit(0)).cast(MONEY).alias("matched_revenue"),
    )


def exclusion_impact(payments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per month: all payments and revenue, and those the exclusion list removes."""
    one = one_per_payment(payments, ["email", "device_id", "paid_at", "amount"]).filter(F.col("paid_at").isNotNull())
    flagged = pairs.select("email", "device_id").distinct().withColumn("_excluded", F.lit(True))
    rows = with_month(one.join(flagged, ["email", "device_id"], "left"))
    x = F.coalesce(F.col("_excluded"), F.lit(False))
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.when(x, F.lit(1))).alias("excluded"),
        F.coalesce(F.sum(F.when(x, F.col("amount"))), F.lit(0)).cast(MONEY).alias("excluded_revenue"),
    )


def weekly_payers_approx(payments: DataFrame) -> DataFrame:
    """Estimated distinct successful payers per ISO week and package id, with the exact payment count."""
    rows = with_iso_week(successful_payments(payments).filter(F.col("paid_at").isNotNull()))
    rep = approx_distinct(rows, ["iso_year", "iso_week", "package_id"], "email", "payers_estimate",
                          extra_aggs=[F.count(F.lit(1)).alias("payments")])
    return rep.select("iso_year", "iso_week", "package_id", "payments", "payers_estimate")


def monthly_payers_approx(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Estimated distinct converting payers per month and tracker, with exact revenue."""
    rows = with_month(attribute_first(staged.filter(F.col("stage") == "full"), installs)
                      .filter(F.col("paid_at").isNotNull()))
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue")
    rep = approx_distinct(rows, ["year", "month", "tracker"], "email", "payers_estimate", extra_aggs=[revenue])
    return rep.select("year", "month", "tracker", "revenue", "payers_estimate")


# --------------------------------------------------------------------------- runs over a folder of tables

def _stages(spark: SparkSession, root: str, rule: str = "after_promo") -> DataFrame:
    session.allow_skew_splits(spark)
    return payment_stages(read_table(spark, root, "payments"), rule)


def run_payment_stages(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root)


def run_payment_stages_promo_or_primary(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root, "promo_or_primary")


def run_payment_stages_first_autopay(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root, "first_autopay")


def run_weekly_conversions(spark: SparkSession, root: str) -> DataFrame:
    return weekly_conversions(_stages(spark, root))


def run_monthly_conversions(spark: SparkSession, root: str) -> DataFrame:
    return monthly_conversions(_stages(spark, root))


def run_payment_trackers(spark: SparkSession, root: str) -> DataFrame:
    return payment_trackers(read_table(spark, root, "payments"), read_table(spark, root, "installs"))


def run_tracker_revenue(spark: SparkSession, root: str) -> DataFrame:
    return tracker_revenue(read_table(spark, root, "payments"), read_table(spark, root, "installs"))


def run_monthly_attributed_conversions(spark: SparkSession, root: str) -> DataFrame:
    return monthly_attributed_conversions(_stages(spark, root), read_table(spark, root, "installs"), dedup=True)


def run_monthly_attributed_conversions_first_autopay(spark: SparkSession, root: str) -> DataFrame:
    return monthly_attributed_conversions(_stages(spark, root, "first_autopay"),
                                          read_table(spark, root, "installs"), dedup=False)


def run_monthly_tracker_conversions(spark: SparkSession, root: str) -> DataFrame:
    return monthly_tracker_conversions(_stages(spark, root), read_table(spark, root, "installs"), dedup=True)


def run_monthly_tracker_conversions_first_autopay(spark: SparkSession, root: str) -> DataFrame:
    return monthly_tracker_conversions(_stages(spark, root, "first_autopay"),
                                       read_table(spark, root, "installs"), dedup=False)


def run_monthly_tracker_repeats(spark: SparkSession, root: str) -> DataFrame:
    return monthly_tracker_repeats(_stages(spark, root), read_table(spark, root, "installs"), dedup=True)


def run_monthly_tracker_repeats_first_autopay(spark: SparkSession, root: str) -> DataFrame:
    return monthly_tracker_repeats(_stages(spark, root, "first_autopay"),
                                   read_table(spark, root, "installs"), dedup=False)


def run_weekly_attributed_conversions(spark: SparkSession, root: str) -> DataFrame:
    return weekly_attributed_conversions(_stages(spark, root), read_table(spark, root, "installs"), dedup=False)


def run_weekly_tracker_conversions(spark: SparkSession, root: str) -> DataFrame:
    return weekly_tracker_conversions(_stages(spark, root), read_table(spark, root, "installs"))


def run_weekly_tracker_repeats(spark: SparkSession, root: str) -> DataFrame:
    return weekly_tracker_repeats(_stages(spark, root, "promo_or_primary"), read_table(spark, root, "installs"))


def run_weekly_repeat_details(spark: SparkSession, root: str) -> DataFrame:
    return weekly_repeat_details(_stages(spark, root, "promo_or_primary"), read_table(spark, root, "installs"))


def _residual(spark: SparkSession, root: str, domain: str = "team.example") -> DataFrame:
    pairs = exclusion_pairs(read_table(spark, root, "exclusion_notes"), domain)
    return residual_payments(read_table(spark, root, "payments"), read_table(spark, root, "installs"), pairs)


def run_residual_payments(spark: SparkSession, root: str) -> DataFrame:
    return expand_copies(_residual(spark, root))


def run_residual_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return residual_monthly_stats(_residual(spark, root))


def run_tracker_stage_revenue(spark: SparkSession, root: str) -> DataFrame:
    return tracker_stage_revenue(_stages(spark, root), read_table(spark, root, "installs"))


def run_weekly_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    return weekly_stage_summary(_stages(spark, root))


def run_subscription_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return subscription_lifecycle(_stages(spark, root))


def run_promo_cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    return promo_cohort_conversion(subscription_lifecycle(_stages(spark, root)))


def run_attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    return attribution_coverage(read_table(spark, root, "payments"), read_table(spark, root, "installs"))


def run_exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    pairs = exclusion_pairs(read_table(spark, root, "exclusion_notes"), "team.example")
    return exclusion_impact(read_table(spark, root, "payments"), pairs)


def run_weekly_payers_approx(spark: SparkSession, root: str) -> DataFrame:
    return weekly_payers_approx(read_table(spark, root, "payments"))


def run_monthly_payers_approx(spark: SparkSession, root: str) -> DataFrame:
    return monthly_payers_approx(_stages(spark, root), read_table(spark, root, "installs"))
