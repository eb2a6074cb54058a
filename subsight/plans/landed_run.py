"""From landed payment and install files to the weekly conversion report, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.operators.attribution import attribute_first
from subsight.operators.dedup import keep_first
from subsight.plans.conversions import MONEY, payment_stages, with_iso_week
from subsight.sources.csv_lines import parse_install_exports, parse_payment_reports
from subsight.sources.exports import parse_export_lines
from subsight.sources.sinks import write_table
from subsight.tables import read_table


def landed_payments(from_exports: DataFrame, from_reports: DataFrame) -> DataFrame:
    """One row for each payment_id of both kinds of files.

    The row of the first file in name order counts, then that of the lowest
    line; of the same line in both kinds, the export's. So the order in which
    files land changes nothing. Rows without a payment_id are left out.
    """
    rows = from_exports.withColumn("_kind", F.lit(0)).unionByName(from_reports.withColumn("_kind", F.lit(1)))
    return keep_first(rows.where("payment_id IS NOT NULL"), ["payment_id"], ["file_name", "line_no", "_kind"]).drop("_kind")


def weekly_tracker_report(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Per ISO week and tracker: new conversions and renewals, with their revenue."""
    rows = staged.where("stage IN ('full', 'repeat') AND paid_at IS NOT NULL")
    full = F.col("stage") == "full"

    def revenue(of):
        return F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0)).cast(MONEY)

    return with_iso_week(attribute_first(rows, installs)).groupBy("iso_year", "iso_week", "tracker").agg(
        F.count_if(full).alias("conversions"), revenue(full).alias("conversion_revenue"),
        F.count_if(~full).alias("renewals"), revenue(~full).alias("renewal_revenue"))


def landed_conversion_run(export_lines: DataFrame, csv_lines: DataFrame, out_dir: str) -> DataFrame:
    """Read all landed files, write what they hold under ``out_dir``, and report on it.

    Writes the typed ``payments`` (one row for each payment) and ``installs``
    (one for each device, the first in file order), the ``quarantine`` of lines
    that no reader could place, with file and line number, and the ``report``,
    which is returned. Payments are labelled over the whole history.
    """
    exports, bad_exports = parse_export_lines(export_lines)
    reports, bad_reports = parse_payment_reports(csv_lines)
    installs, bad_installs = parse_install_exports(csv_lines)
    quarantine = bad_exports.drop("fields").unionByName(bad_reports).unionByName(bad_installs)
    write_table(quarantine.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", "reason"), f"{out_dir}/quarantine")
    payments = write_table(landed_payments(exports, reports), f"{out_dir}/payments")
    devices = write_table(keep_first(installs.where("profile_id IS NOT NULL"), ["profile_id"], ["file_name", "line_no"]), f"{out_dir}/installs")
    report = weekly_tracker_report(payment_stages(payments, unique=True), devices.withColumn("row_no", F.struct("file_name", "line_no")))
    return write_table(report, f"{out_dir}/report")


def run_landed_conversion_run(spark: SparkSession, root: str) -> DataFrame:
    session.allow_skew_splits(spark)
    return landed_conversion_run(read_table(spark, root, "export_lines"), read_table(spark, root, "csv_lines"),
                                 session.run_dir(spark, "landed_conversion_run"))
