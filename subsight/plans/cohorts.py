"""What the payers brought by each install tracker are worth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight import session
from subsight.functions import dates as D
from subsight.operators.attribution import attribute_first
from subsight.plans.conversions import MONEY, successful_payments
from subsight.tables import read_table

TRACKER_COHORT_VALUE_SQL = """
WITH one AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY export_file,
    amount NULLS FIRST, status NULLS FIRST, paid_at NULLS FIRST, package_id NULLS FIRST, package NULLS FIRST,
    email NULLS FIRST, device_id NULLS FIRST, payment_type NULLS FIRST, promo NULLS FIRST) = 1
),
paid AS (
  SELECT *, year(paid_at) * 12 + month(paid_at) - 1 AS m FROM one
  WHERE lower(status) = 'успешно' AND email IS NOT NULL AND package_id IS NOT NULL AND paid_at IS NOT NULL
),
devices AS (
  SELECT profile_id, CASE WHEN tracker_name NOT IN ('null', 'None', 'N/A') THEN tracker_name END AS tracker FROM installs
  WHERE profile_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY row_no) = 1
),
payers AS (
  SELECT email, m AS cohort, coalesce(tracker, 'unknown') AS tracker FROM (
    SELECT * FROM paid QUALIFY row_number() OVER (PARTITION BY email ORDER BY paid_at, payment_id) = 1)
  LEFT JOIN devices ON device_id = profile_id
),
sizes AS (SELECT cohort, tracker, count(*) AS cohort_payers FROM payers GROUP BY ALL),
months AS (
  SELECT cohort, tracker, m - cohort AS month_no, count(DISTINCT email) AS active_payers, sum(amount) AS revenue
  FROM paid JOIN payers USING (email) GROUP BY ALL
)
SELECT CAST(cohort // 12 AS INTEGER) AS year, CAST(cohort % 12 + 1 AS INTEGER) AS month, tracker,
       CAST(month_no AS INTEGER) AS month_no, cohort_payers, active_payers, revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort, tracker ORDER BY month_no) AS DOUBLE) / cohort_payers AS revenue_per_payer
FROM months JOIN sizes USING (cohort, tracker)"""


def tracker_cohort_value(payments: DataFrame, installs: DataFrame) -> DataFrame:
    """Payers by month of first payment and tracker: how many stay active, and their revenue, month by month.

    A payer keeps the tracker of their first payment's device. Payments are
    summed by payer and month before anything else, so a payer with very many
    payments is a few rows. revenue_per_payer is all revenue up to that month
    over all payers of the cohort. Refunds are not subtracted.
    """
    paid = successful_payments(payments).where("paid_at IS NOT NULL")
    month = D.year("paid_at") * 12 + D.month("paid_at") - 1
    months = session.materialize(paid.groupBy("email", month.alias("paid_month")).agg(
        F.sum("amount").alias("amount"), F.min(F.struct("paid_at", "payment_id", "device_id")).alias("first")), "payer_months")
    payers = months.groupBy("email").agg(F.min("paid_month").alias("cohort"), F.min("first").alias("first")).select(
        "email", "cohort", "first.device_id")
    value = months.join(attribute_first(payers, installs), "email").groupBy(
        "cohort", "tracker", (F.col("paid_month") - F.col("cohort")).alias("month_no")).agg(
        F.count("*").alias("active_payers"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    # A cohort has one row a month, the first with all its payers.
    so_far = Window.partitionBy("cohort", "tracker").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    payers_of_cohort = F.first("active_payers").over(so_far)
    return value.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("year"), (F.col("cohort") % 12 + 1).cast("int").alias("month"), "tracker",
        F.col("month_no").cast("int").alias("month_no"), payers_of_cohort.alias("cohort_payers"), "active_payers", "revenue",
        (F.sum("revenue").over(so_far).cast("double") / payers_of_cohort).alias("revenue_per_payer"))


def run_tracker_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    return tracker_cohort_value(read_table(spark, root, "payments"), read_table(spark, root, "installs"))
