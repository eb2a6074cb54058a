"""Who pays: payers behind several e-mails, revenue with subtotals, and payers that months have in common."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.operators.attribution import attribute_first
from subsight.operators.components import components
from subsight.operators.distinct import distinct_sketch
from subsight.plans.conversions import MONEY, successful_payments, with_month
from subsight.plans.conversions_sql import EXCLUSION_PAIRS_SQL, PAYMENT_STAGES_SQL
from subsight.sources.notes import exclusion_pairs
from subsight.sources.sinks import write_table
from subsight.tables import read_table

_PAID = f"""
paid AS (
  SELECT p.*, coalesce(i.tracker, 'unknown') AS tracker, CAST(date_trunc('month', paid_at) AS DATE) AS m
  FROM ({PAYMENT_STAGES_SQL}) p LEFT JOIN (
    SELECT profile_id, CASE WHEN tracker_name NOT IN ('null', 'None', 'N/A') THEN tracker_name END AS tracker FROM installs
    WHERE profile_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY row_no) = 1
  ) i ON device_id = profile_id
  WHERE paid_at IS NOT NULL
)"""

REVENUE_SUBTOTALS_SQL = f"""WITH {_PAID}
SELECT package_id, tracker, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       count(*) AS payments, coalesce(sum(amount), 0) AS revenue, count(DISTINCT email) AS payers
FROM paid GROUP BY CUBE (package_id, tracker, m)"""

#: Exact numbers, which the estimates are measured against.
MONTHLY_PAYER_OVERLAP_SQL = f"""WITH {_PAID},
payers AS (SELECT DISTINCT tracker, m, email FROM paid UNION SELECT DISTINCT NULL, m, email FROM paid),
sizes AS (SELECT tracker, m, count(*) AS n FROM payers GROUP BY ALL),
shared AS (
  SELECT a.tracker, a.m AS month_a, b.m AS month_b, count(*) AS n FROM payers a
  JOIN payers b ON a.tracker IS NOT DISTINCT FROM b.tracker AND a.email = b.email AND a.m < b.m GROUP BY ALL
)
SELECT a.m AS month_a, b.m AS month_b, a.tracker, CAST(a.n AS DOUBLE) AS payers_a, CAST(b.n AS DOUBLE) AS payers_b,
       CAST(coalesce(s.n, 0) AS DOUBLE) AS payers_shared
FROM sizes a JOIN sizes b ON a.tracker IS NOT DISTINCT FROM b.tracker AND a.m < b.m
LEFT JOIN shared s ON s.tracker IS NOT DISTINCT FROM a.tracker AND s.month_a = a.m AND s.month_b = b.m"""

PAYER_IDENTITIES_SQL = f"""
WITH RECURSIVE used AS (
  SELECT DISTINCT email, device_id FROM payments p WHERE email IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({EXCLUSION_PAIRS_SQL}) x WHERE x.email = p.email AND x.device_id = p.device_id)
),
reached AS (
  SELECT DISTINCT email, email AS other FROM used
  UNION
  SELECT r.email, b.email FROM reached r JOIN used a ON a.email = r.other JOIN used b ON b.device_id = a.device_id
),
payers AS (SELECT email, min(other) AS payer FROM reached GROUP BY email)
SELECT email, payer, emails, devices FROM payers JOIN (
  SELECT payer, count(DISTINCT email) AS emails, count(DISTINCT device_id) AS devices
  FROM payers JOIN used USING (email) GROUP BY payer) USING (payer)"""

#: Entries of a payer summary, as a power of two: up to there it is exact, beyond it about 0.8 % off.
SUMMARY_SIZE = 14


def attributed_payments(payments: DataFrame, installs: DataFrame) -> DataFrame:
    """Successful payments with a date, their calendar month, and the tracker of their device's first install."""
    return with_month(attribute_first(successful_payments(payments).where("paid_at IS NOT NULL"), installs))


def revenue_subtotals(paid: DataFrame) -> DataFrame:
    """Payments, revenue and distinct payers by package, tracker and month, and by every subset of these.

    A column is null where its row is a subtotal over it. Payments are summed
    by payer before the subtotals are formed, and again within each of them,
    so that a payer counts once at every level and no level, not even the
    grand total, gathers its payers in one task.
    """
    keys = ["package_id", "tracker", "year", "month"]
    values = [["package_id"], ["tracker"], ["year", "month"]]
    levels = [[c for value in chosen for c in value] + ["email"] for size in range(4) for chosen in combinations(values, size)]
    per_payer = paid.groupBy(*keys, "email").agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    subtotals = per_payer.groupingSets([[F.col(c) for c in level] for level in levels], *keys, "email").agg(
        F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    return subtotals.groupBy(*keys).agg(F.sum("payments").alias("payments"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                                        F.count("*").alias("payers"))


def payer_summaries(paid: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """(tracker, month, payers): for each tracker and month, a theta sketch of its payers.

    A sketch has a bounded size, and several can later be united or intersected
    without the payments.
    """
    month = F.make_date("year", "month", F.lit(1))
    return paid.groupBy("tracker", month.alias("month")).agg(distinct_sketch("email", size).alias("payers"))


def monthly_payer_overlap(summaries: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Estimated payers that two months have in common, for each tracker and (tracker null) over all of them.

    Works on stored :func:`payer_summaries` alone. A payer of several trackers
    counts once in the rows over all trackers.
    """
    together = summaries.groupBy("month").agg(F.theta_union_agg("payers", size).alias("payers"))
    every = summaries.unionByName(together.withColumn("tracker", F.lit(None).cast("string")))
    a, b = (every.select(F.col("tracker").alias(f"tracker_{x}"), F.col("month").alias(f"month_{x}"), F.col("payers").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("tracker_a").eqNullSafe(F.col("tracker_b")) & (F.col("month_a") < F.col("month_b")))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select("month_a", "month_b", F.col("tracker_a").alias("tracker"), estimate("a").alias("payers_a"),
                        estimate("b").alias("payers_b"), estimate(F.theta_intersection("a", "b")).alias("payers_shared"))


def payer_identities(payments: DataFrame, excluded: DataFrame) -> DataFrame:
    """For each e-mail, the payer behind it: the smallest e-mail linked to it by shared devices, over any number of steps.

    ``excluded`` are (email, device_id) pairs of test accounts, whose payments
    don't count. A device links each of its e-mails to the smallest of them
    instead of to each other, so one that very many share adds no more links
    than it has e-mails.
    """
    used = payments.select("email", "device_id").where("email IS NOT NULL").distinct()
    used = session.materialize(used.join(excluded.select("email", "device_id"), ["email", "device_id"], "left_anti"), "used_devices")
    devices = used.where("device_id IS NOT NULL").groupBy("device_id").agg(F.min("email").alias("first_email"))
    linked = used.join(devices, "device_id").select(F.col("email").alias("a"), F.col("first_email").alias("b"))
    roots = components(linked).select(F.col("node").alias("email"), "root")
    payers = session.materialize(used.select("email").distinct().join(roots, "email", "left").select(
        "email", F.coalesce("root", "email").alias("payer")), "payers")
    owned = devices.select(F.col("first_email").alias("email")).join(payers, "email").groupBy("payer").agg(F.count("*").alias("devices"))
    sizes = payers.groupBy("payer").agg(F.count("*").alias("emails")).join(owned, "payer", "left").fillna(0, ["devices"])
    return payers.join(sizes, "payer").select("email", "payer", "emails", "devices")


def _attributed(spark: SparkSession, root: str) -> DataFrame:
    session.allow_skew_splits(spark)
    return attributed_payments(read_table(spark, root, "payments"), read_table(spark, root, "installs"))


def run_revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return revenue_subtotals(_attributed(spark, root))


def run_monthly_payer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Write the payer summaries to the shared folder and answer the overlaps from there."""
    stored = write_table(payer_summaries(_attributed(spark, root)), f"{session.run_dir(spark, 'monthly_payer_overlap')}/payer_summaries")
    return monthly_payer_overlap(stored)


def run_payer_identities(spark: SparkSession, root: str) -> DataFrame:
    session.allow_skew_splits(spark)
    return payer_identities(read_table(spark, root, "payments"), exclusion_pairs(read_table(spark, root, "exclusion_notes"), "team.example"))
