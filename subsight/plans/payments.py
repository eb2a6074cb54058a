"""Payment-table hygiene and ledger reports.

These reports look at the weekly export rows as landed: copies of one payment
across files, rows that land weeks late, declines, refunds, devices shared by
several payers and packages renamed under one id. The ledger merges all
weekly files into one table keyed by payment id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.functions import dates as D
from subsight.functions.text import norm
from subsight.operators.attribution import install_map
from subsight.plans.conversions import MONEY, SUCCESS, one_per_payment, with_month
from subsight.streaming.state import VersionedTable
from subsight.tables import read_table

LEDGER_COLUMNS = ("payment_id", "amount", "status", "paid_at", "package_id", "email", "device_id",
                  "payment_type", "promo")

#: Lower-cased, stripped status of a declined payment.
DECLINED = "отказ"

#: The exact status text of a clean successful payment.
SUCCESS_TEXT = "Успешно"


def payment_quality(payments: DataFrame) -> DataFrame:
    """Per export file: rows, ids, ids repeated anywhere, and dirty values.

    Value counts are one partially aggregated pass per file. Id counts go
    through one narrow row per (file, payment_id) and the per-id total, so no
    row is expanded for several distinct counts and the full rows are never
    joined.
    """
    status = F.col("status")
    values = payments.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"null_{c}")
          for c in ("paid_at", "email", "device_id", "package_id", "promo")],
        F.count(F.when(~F.coalesce(F.lower(status) == SUCCESS, F.lit(False)), F.lit(1))).alias("not_success"),
        F.count(F.when((norm(status) == SUCCESS) & (status != SUCCESS_TEXT), F.lit(1))).alias("status_variants"),
    )
    per_file_id = payments.groupBy("export_file", "payment_id").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_file_id.groupBy("payment_id").agg(F.sum("_n").alias("_id_rows"))
    ids = (per_file_id.join(per_id, "payment_id")
           .groupBy("export_file").agg(
               F.count("payment_id").alias("distinct_ids"),
               F.count(F.when(F.col("_id_rows") > 1, F.col("payment_id"))).alias("repeated_ids")))
    j = values.join(ids, "export_file", "left")
    return j.select("export_file", "rows", F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
                    F.coalesce("repeated_ids", F.lit(0)).alias("repeated_ids"),
                    *[f"null_{c}" for c in ("paid_at", "email", "device_id", "package_id", "promo")],
                    "not_success", "status_variants")


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payment ids with several rows: how many rows and files, and whether the copies agree.

    Copies agree when the smallest and the largest of their other columns (as
    one struct, nulls equal) are the same row - two partial aggregations, per
    (id, file) then per id, with no distinct counts.
    """
    others = F.struct(*[c for c in payments.columns if c not in ("payment_id", "export_file")])
    per_file = payments.groupBy("payment_id", "export_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min(others).alias("_lo"), F.max(others).alias("_hi"))
    rep = per_file.groupBy("payment_id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return (rep.filter(F.col("rows") > 1)
            .select("payment_id", "rows", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def file_week(export_file: str = "export_file"):
    """The Monday in the file name: the date after ``ReportPayments.``."""
    text = F.regexp_extract(F.col(export_file), r"ReportPayments\.(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def late_payments(payments: DataFrame) -> DataFrame:
    """Rows that landed in a weekly file later than the week they were paid in."""
    rows = payments.filter(F.col("paid_at").isNotNull()).select(
        "payment_id", "export_file", "paid_at",
        (F.datediff(file_week(), D.week_start("paid_at")) / 7).cast("int").alias("weeks_late"))
    late = rows.filter(F.col("weeks_late") >= 1)
    first = F.min(F.struct("paid_at", "weeks_late")).alias("_r")
    return (late.groupBy("payment_id", "export_file").agg(first)
            .select("payment_id", "export_file", "_r.paid_at", "_r.weeks_late"))


def decline_summary(payments: DataFrame) -> DataFrame:
    """Declined payments, their amount and payers per month and decline reason."""
    rows = with_month(one_per_payment(payments, ["status", "paid_at", "amount", "email", "decline_reason"])
                      .filter((norm("status") == DECLINED) & F.col("paid_at").isNotNull()))
    return rows.groupBy("year", "month", "decline_reason").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.count_distinct("email").alias("payers"))


def refund_summary(payments: DataFrame) -> DataFrame:
    """Refunded payments and refunded amounts per month and package id."""
    rows = with_month(one_per_payment(payments, ["paid_at", "package_id", "refund", "refund_amount"]).filter(
        F.col("refund").isNotNull() & F.col("paid_at").isNotNull() & F.col("package_id").isNotNull()))
    return rows.groupBy("year", "month", "package_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.coalesce(F.sum(F.coalesce(F.col("refund_amount"), F.lit(0))), F.lit(0)).cast(MONEY).alias("refunded"))


def shared_devices(payments: DataFrame) -> DataFrame:
    """Devices used by at least two e-mails, with the sorted distinct e-mails."""
    rows = one_per_payment(payments, ["device_id", "email"]).filter(F.col("device_id").isNotNull() & F.col("email").isNotNull())
    per_pair = rows.groupBy("device_id", "email").agg(F.count(F.lit(1)).alias("_n"))
    rep = per_pair.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("emails"),
        F.sum("_n").cast("long").alias("payments"),
        F.array_sort(F.collect_list("email")).alias("emails_list"))
    return rep.filter(F.col("emails") >= 2)


def package_name_history(payments: DataFrame) -> DataFrame:
    """Package ids seen under several names, with each name's first and last use."""
    rows = payments.filter(F.col("package_id").isNotNull())
    names = rows.groupBy("package_id", "package").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("paid_at").alias("first_seen"), F.max("paid_at").alias("last_seen"))
    renamed = names.groupBy("package_id").agg(F.count(F.lit(1)).alias("_names")).filter(F.col("_names") >= 2)
    return names.join(renamed.select("package_id"), "package_id")


def payment_ledger(payments: DataFrame) -> DataFrame:
    """One row per payment id with the values of its row from the last export file.

    Files are applied in text order of their names, a later file's row
    replacing the stored one; of differing rows within that file the largest by
    the ledger's columns, in their order, stands (null is smaller than any
    value). first_file, last_file and copies record where the payment appeared.
    Applying the same files again changes nothing.
    """
    values = LEDGER_COLUMNS[1:]
    return payments.groupBy("payment_id").agg(
        F.max(F.struct("export_file", *values)).alias("_last"), F.min("export_file").alias("first_file"),
        F.count(F.lit(1)).alias("copies"),
    ).select("payment_id", *(f"_last.{c}" for c in values), "first_file", F.col("_last.export_file").alias("last_file"), "copies")


def merge_ledger(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply more weekly rows to a stored ledger.

    The stored row is replaced by the new row of the greatest file name when
    that name is not smaller than the stored ``last_file``; files and copies
    are combined. Re-applying files that are already merged is a no-op for
    values and file bounds (copies count the rows each run applies, so
    re-applying is only done through :func:`resume_ledger`).
    """
    new = payment_ledger(payments)
    cols = list(LEDGER_COLUMNS[1:])
    old = ledger.select("payment_id", *[F.col(c).alias("_o_" + c) for c in cols + ["first_file", "last_file", "copies"]])
    j = old.join(new, "payment_id", "full_outer")
    take_new = F.col("last_file").isNotNull() & (
        F.col("_o_last_file").isNull() | (F.col("last_file") >= F.col("_o_last_file")))
    out = [F.when(take_new, F.col(c)).otherwise(F.col("_o_" + c)).alias(c) for c in cols]
    return j.select(
        "payment_id", *out,
        F.least("first_file", "_o_first_file").alias("first_file"),
        F.greatest("last_file", "_o_last_file").alias("last_file"),
        (F.coalesce(F.col("copies"), F.lit(0)) + F.coalesce(F.col("_o_copies"), F.lit(0))).alias("copies"))


def resume_ledger(spark: SparkSession, payments: DataFrame, table_dir: str, files_per_step: int = 8) -> DataFrame:
    """Build the ledger file group by file group, resuming after a stop.

    Each step merges the next export files (in text order) into the ledger and
    commits a new version of the table, with the names of all files merged so
    far beside it. A restarted run merges every file that the newest committed
    version does not name, so a file that lands late is merged whatever its
    name, and no file is applied twice. Returns the latest version.
    """
    table = VersionedTable(spark, table_dir)
    current = table.read()
    step = table.latest_version() or 0
    merged_files = lambda version: f"{table_dir}/merged_files/v={version}"
    # File names only (one per weekly export), gathered to plan the steps.
    done = set() if current is None else {r[0] for r in spark.read.parquet(merged_files(step)).collect()}
    todo = sorted({r[0] for r in payments.select("export_file").distinct().collect()} - done)
    for i in range(0, len(todo), files_per_step):
        group = todo[i:i + files_per_step]
        rows = payments.filter(F.col("export_file").isin(group))
        merged = payment_ledger(rows) if current is None else merge_ledger(current, rows)
        step += 1
        done.update(group)
        spark.createDataFrame([(f,) for f in sorted(done)], "export_file string").write.mode("overwrite").parquet(merged_files(step))
        current = table.write(merged, step)
    return current


def run_payment_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return payment_quality(read_table(spark, root, "payments"))


def run_duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_payments(read_table(spark, root, "payments"))


def run_late_payments(spark: SparkSession, root: str) -> DataFrame:
    return late_payments(read_table(spark, root, "payments"))


def run_decline_summary(spark: SparkSession, root: str) -> DataFrame:
    return decline_summary(read_table(spark, root, "payments"))


def run_refund_summary(spark: SparkSession, root: str) -> DataFrame:
    return refund_summary(read_table(spark, root, "payments"))


def run_shared_devices(spark: SparkSession, root: str) -> DataFrame:
    return shared_devices(read_table(spark, root, "payments"))


def run_package_name_history(spark: SparkSession, root: str) -> DataFrame:
    return package_name_history(read_table(spark, root, "payments"))


def run_payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    return resume_ledger(spark, read_table(spark, root, "payments"),
                         f"{session.run_dir(spark, 'payment_ledger')}/ledger", files_per_step=52)


def run_install_attribution_map(spark: SparkSession, root: str) -> DataFrame:
    return install_map(read_table(spark, root, "installs"))
