"""Payments on which the payment store and the exported reports disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators.dedup import keep_last
from subsight.plans.conversions import SUCCESS
from subsight.plans.payments import payment_ledger
from subsight.tables import read_table

PAYMENT_STORE_RECONCILIATION_SQL = """
WITH store AS (
  SELECT order_id, app_id, price, status = 'succeeded' AS paid FROM payments_db
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id DESC) = 1
),
report AS (
  SELECT payment_id, amount, paid_at, coalesce(lower(status) = 'успешно', false) AS paid FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY export_file DESC, amount DESC NULLS LAST,
    status DESC NULLS LAST, paid_at DESC NULLS LAST) = 1
)
SELECT coalesce(order_id, payment_id) AS payment_id,
       CASE WHEN payment_id IS NULL THEN 'missing_in_report' WHEN order_id IS NULL THEN 'missing_in_store'
            ELSE 'differs' END AS issue,
       app_id, price AS store_amount, amount AS report_amount, s.paid AS store_paid, r.paid AS report_paid
FROM store s FULL JOIN report r ON order_id = payment_id
WHERE payment_id IS NULL
   OR order_id IS NULL AND paid_at >= (SELECT min(created_date) FROM payments_db)
   OR order_id IS NOT NULL AND (price IS DISTINCT FROM amount OR s.paid <> r.paid)"""


def reconcile_payments(store: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment that only one side has, or whose amount or success differs.

    The store's newest row of an order is compared with the payment's row in
    the ledger of all reports. The store begins later than the reports, so
    payments older than its first row, or without a time, are not missed in it.
    """
    orders = keep_last(store.select("order_id", "id", "app_id", "price", "status"), ["order_id"], ["id"]).select(
        F.col("order_id").alias("payment_id"), "app_id", F.col("price").alias("store_amount"),
        F.coalesce(F.col("status") == "succeeded", F.lit(False)).alias("store_paid"))
    reported = payment_ledger(payments).select(
        "payment_id", "paid_at", F.col("amount").alias("report_amount"),
        F.coalesce(F.lower("status") == SUCCESS, F.lit(False)).alias("report_paid"))
    store_begins = store.agg(F.min("created_date").cast("timestamp_ntz")).scalar()
    no_report, no_order = F.col("report_paid").isNull(), F.col("store_paid").isNull()
    differs = ~F.col("store_amount").eqNullSafe(F.col("report_amount")) | (F.col("store_paid") != F.col("report_paid"))
    issue = (F.when(no_report, "missing_in_report")
             .when(no_order, F.when(F.col("paid_at").cast("timestamp_ntz") >= store_begins, "missing_in_store"))
             .when(differs, "differs"))
    return orders.join(reported, "payment_id", "full_outer").withColumn("issue", issue).where("issue IS NOT NULL").select(
        "payment_id", "issue", "app_id", "store_amount", "report_amount", "store_paid", "report_paid")


def run_payment_store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_payments(read_table(spark, root, "payments_db"), read_table(spark, root, "payments"))
