"""The whole payment-conversion run: classify once, then emit every report.

Payments are deduplicated once and classified once by both rules, and the
deduplicated payments and the staged rows, with a stage column for each rule,
are written to the run folder; every report then reads the stored stages
instead of recomputing the classification. Each report is written beside them
as Parquet, and the run returns one row per report with its path and size.
The residual rows are a report and what their monthly numbers are read from.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.operators.attribution import expand_copies
from subsight.plans import conversions as C
from subsight.sources.notes import exclusion_pairs
from subsight.sources.sinks import write_table
from subsight.tables import read_table


def attributed_conversion_report(spark: SparkSession, payments: DataFrame, installs: DataFrame,
                                 notes: DataFrame, out_dir: str, domain: str = "team.example",
                                 parallel_jobs: int = 4) -> DataFrame:
    """Write all conversion reports under ``out_dir``; return (report, rows, path) per report."""
    one = write_table(C.one_per_payment(payments, [*C.PAYMENT_ORDER, "app"]), f"{out_dir}/payments")
    rules = {"after_promo": "after_promo", "promo_or_primary": "promo_or_primary"}
    stages = write_table(C.payment_stages_by_rules(one, rules, unique=True), f"{out_dir}/stages")
    after, primary = (stages.select(*C.STAGE_COLUMNS, F.col(name).alias("stage")) for name in rules)
    pairs = exclusion_pairs(notes, domain)
    residual = write_table(expand_copies(C.residual_payments(one, installs, pairs, unique=True)), f"{out_dir}/reports/residual_payments")
    # The reports on conversions and renewals attribute few devices, so they need not all shuffle every install.
    devices = stages.where(" OR ".join(f"{name} IN ('full', 'repeat')" for name in rules)).select(F.col("device_id").alias("profile_id"))
    known = write_table(installs.join(devices.distinct(), "profile_id", "left_semi"), f"{out_dir}/installs")
    reports = {
        "weekly_conversions": lambda: C.weekly_conversions(after),
        "monthly_conversions": lambda: C.monthly_conversions(after),
        "tracker_revenue": lambda: C.tracker_revenue(one, installs, unique=True),
        "monthly_attributed_conversions": lambda: C.monthly_attributed_conversions(after, known),
        "monthly_tracker_conversions": lambda: C.monthly_tracker_conversions(after, known),
        "monthly_tracker_repeats": lambda: C.monthly_tracker_repeats(after, known),
        "weekly_attributed_conversions": lambda: C.weekly_attributed_conversions(after, known),
        "weekly_tracker_conversions": lambda: C.weekly_tracker_conversions(after, known),
        "weekly_tracker_repeats": lambda: C.weekly_tracker_repeats(primary, known),
        "residual_monthly_stats": lambda: C.residual_monthly_stats(residual.withColumn("copies", F.lit(1))),
    }

    def line(name, stored):
        path = f"{out_dir}/reports/{name}"
        return stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))

    def write(item):
        name, build = item
        return line(name, write_table(build(), f"{out_dir}/reports/{name}"))

    # Reports are independent jobs; submitting them from several threads lets
    # their stages share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(write, reports.items()))
    summary = line("residual_payments", residual)
    for row in rows:
        summary = summary.unionByName(row)
    return summary


def run_attributed_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return attributed_conversion_report(
        spark, read_table(spark, root, "payments"), read_table(spark, root, "installs"),
        read_table(spark, root, "exclusion_notes"), session.run_dir(spark, "attributed_conversion_report"))
