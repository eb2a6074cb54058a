"""Readers and writers: raw export files, the resumable ledger, report files and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from subsight.plans.conversions import run_weekly_conversions
from subsight.plans.marketing import campaign_week_job, run_daily_kpi_job
from subsight.plans.payments import payment_ledger, resume_ledger
from subsight.sources.exports import HEADER_START, parse_export_lines, read_export_text
from subsight.sources.sinks import write_report
from tests.compare import spark_rows


def test_export_text_round_trip(spark, sf001):
    """Landed export files read from text give the same rows as the line table."""
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    folder = tempfile.mkdtemp(prefix="exports-")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, body in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(body))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        read = read_export_text(spark, folder)
        assert read.rdd.getNumPartitions() > len(by_file)
        got = spark_rows(read.filter("line <> ''"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    # Blank lines at the very end of a file are not lines of the text reader.
    assert got == spark_rows(lines.filter("line <> ''").select("file_name", "line_no", "line"))
    rows_text, q_text = parse_export_lines(read)
    rows_table, q_table = parse_export_lines(lines)
    assert spark_rows(rows_text) == spark_rows(rows_table)
    assert spark_rows(q_text) == spark_rows(q_table)


def test_ledger_resumes_and_reruns(spark, odd):
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    files = sorted(r[0] for r in payments.select("export_file").distinct().collect())
    table = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    # A run that stopped after the first half of the files ...
    resume_ledger(spark, payments.filter(F.col("export_file").isin(files[: len(files) // 2])), table, 5)
    # ... is resumed over all files, then run again with nothing new.
    resumed = resume_ledger(spark, payments, table, 5)
    again = resume_ledger(spark, payments, table, 5)
    want = spark_rows(payment_ledger(payments))
    assert spark_rows(resumed) == want
    assert spark_rows(again) == want


def test_ledger_merges_a_file_that_lands_late(spark, odd):
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    late = payments.agg(F.min("export_file")).first()[0]
    table = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    resume_ledger(spark, payments.filter(F.col("export_file") != late), table, 30)
    want = spark_rows(payment_ledger(payments))
    assert spark_rows(resume_ledger(spark, payments, table, 30)) == want
    assert spark_rows(resume_ledger(spark, payments, table, 30)) == want


def test_lines_of_a_file_without_header_are_quarantined(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    headless = lines.filter((F.col("line_no") > 1) & (F.col("line") != "") & ~F.col("line").startswith(HEADER_START))
    rows, quarantine = parse_export_lines(headless)
    assert headless.count() > 0
    assert rows.count() + quarantine.count() == headless.dropDuplicates(["file_name", "line_no"]).count()
    assert rows.count() == 0 and {r.reason for r in quarantine.collect()} == {"no header"}


def test_failed_fetches_leave_stored_push_rows_alone(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    stored = spark.read.parquet(f"{sf001}/campaign_days.parquet")
    pushed = (F.col("campaign") == "Lumo Android push") & F.col("date").between("2024-12-30", "2025-01-05")
    for report in ("campaign", "push"):
        failed = responses.withColumn("http_status", F.when(F.col("report") == report, 500).otherwise(F.col("http_status")))
        merged = campaign_week_job(failed, stored, dt.date(2025, 1, 8))
        columns = ["account_id", "date", "campaign", "impressions", "clicks", "installations"]
        assert spark_rows(merged.filter(pushed).select(*columns)) == spark_rows(stored.filter(pushed).select(*columns).distinct())


def test_report_files(spark, sf001):
    report = run_weekly_conversions(spark, sf001)
    base = tempfile.mkdtemp(prefix="reports-")
    write_report(report, f"{base}/weekly.parquet")
    write_report(report, f"{base}/weekly.csv", fmt="csv", single_file=True)
    assert spark_rows(spark.read.parquet(f"{base}/weekly.parquet")) == spark_rows(report)
    csv = spark.read.option("header", True).csv(f"{base}/weekly.csv")
    assert csv.count() == report.count()
    first = report.orderBy("iso_year", "iso_week", "package").first()
    match = csv.filter((F.col("iso_year") == first["iso_year"]) & (F.col("iso_week") == first["iso_week"])
                       & (F.col("package") == first["package"])).first()
    assert match["users"] == "; ".join(first["users"])


def test_daily_job_filter_reaches_the_scan(spark, sf001):
    """The run day is pushed into the Parquet scan of the responses."""
    from subsight.plans.marketing import daily_kpi
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    day = responses.filter(F.col("date_from") == F.lit("2025-03-14").cast("date"))
    plan = daily_kpi(day)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(date_from,2025-03-14)" in plan
    assert "EvalPython" not in plan
    out = run_daily_kpi_job(spark, sf001)
    assert set(r["action"] for r in out.collect()) <= {"inserted", "overwritten"}


def test_scans_read_only_needed_columns(spark, sf001):
    from subsight.plans.payments import refund_summary, shared_devices
    payments = spark.read.parquet(f"{sf001}/payments.parquet")

    def read(report):
        scan = report._jdf.queryExecution().sparkPlan().collectLeaves().head()
        return set(re.findall(r"(\w+)#", scan.output().mkString(" ")))

    order = {"payment_id", "export_file", "amount", "status", "paid_at", "package_id", "package", "email", "device_id"}
    assert read(shared_devices(payments)) == order
    assert read(refund_summary(payments)) == order | {"payment_type", "promo", "refund", "refund_amount"}


def test_response_json_round_trip(spark, sf001):
    """Responses landed as JSON lines read back with the explicit schema give the same report rows."""
    from subsight.sources.analytics import read_response_json, report_rows
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    folder = tempfile.mkdtemp(prefix="responses-") + "/json"
    responses.write.json(folder)
    landed = read_response_json(spark, folder)
    assert landed.schema == responses.schema
    assert spark_rows(report_rows(landed)) == spark_rows(report_rows(responses))


def test_store_csv_reader(spark, sf001):
    """Store-listing exports landed as quoted CSV files parse like the landed table."""
    import csv
    from subsight.sources.store import read_store_csv, store_performance
    pages = spark.read.parquet(f"{sf001}/store_pages.parquet").filter("account_id = 1000")
    cols = ["date_text", "visitors_text", "installs_text", "conversion_text", "peer_median_text",
            "peer_p25_text", "peer_p75_text", "notes"]
    folder = tempfile.mkdtemp(prefix="store-")
    # Headers in the export's language; the reader matches columns by position.
    header = ["Дата", "Посетители", "Установки", "Конверсия", "Медиана", "25-й процентиль", "75-й процентиль",
              "Примечания"]
    by_file = {}
    for r in pages.collect():
        by_file.setdefault(r["file_name"], []).append([r[c] if r[c] is not None else "" for c in cols])
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, quoting=csv.QUOTE_ALL)
            w.writerow(header)
            w.writerows(rows)
    landed = read_store_csv(spark, folder, 1000)
    assert spark_rows(store_performance(landed)) == spark_rows(store_performance(pages))


def test_report_export_round_trip(spark, sf001):
    from subsight.plans.conversions import run_monthly_tracker_conversions
    from subsight.sources.sinks import run_report_export
    assert spark_rows(run_report_export(spark, sf001)) == spark_rows(run_monthly_tracker_conversions(spark, sf001))


def test_whole_conversion_run_writes_every_report(spark, odd):
    """Each report the run writes equals the same report computed on its own."""
    from subsight.plans import conversions as C
    from subsight.plans.conversion_run import run_attributed_conversion_report
    summary = {r["report"]: (r["rows"], r["path"]) for r in run_attributed_conversion_report(spark, odd).collect()}
    standalone = {
        "weekly_conversions": C.run_weekly_conversions, "monthly_conversions": C.run_monthly_conversions,
        "tracker_revenue": C.run_tracker_revenue,
        "monthly_attributed_conversions": C.run_monthly_attributed_conversions,
        "monthly_tracker_conversions": C.run_monthly_tracker_conversions,
        "monthly_tracker_repeats": C.run_monthly_tracker_repeats,
        "weekly_attributed_conversions": C.run_weekly_attributed_conversions,
        "weekly_tracker_conversions": C.run_weekly_tracker_conversions,
        "weekly_tracker_repeats": C.run_weekly_tracker_repeats,
        "residual_payments": C.run_residual_payments, "residual_monthly_stats": C.run_residual_monthly_stats,
    }
    assert set(summary) == set(standalone)
    for name, run in standalone.items():
        rows, path = summary[name]
        want = run(spark, odd)
        written = spark.read.parquet(path)
        assert rows == want.count(), name
        assert spark_rows(written, want.columns) == spark_rows(want), name
