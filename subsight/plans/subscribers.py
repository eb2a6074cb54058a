"""Unbroken spells of subscriptions, and the monthly balance of subscribers that follows from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight import session
from subsight.plans.conversions import MONEY, successful_payments
from subsight.plans.conversions_sql import PAYMENT_STAGES_SQL
from subsight.tables import read_table

#: Days between two payments after which a subscription counts as broken off.
BREAK_DAYS = 45
AS_OF = dt.date(2025, 6, 30)

SUBSCRIPTION_BREAKS_SQL = f"""
WITH paid AS (
  SELECT *, CAST(paid_at AS DATE) AS day FROM ({PAYMENT_STAGES_SQL}) WHERE CAST(paid_at AS DATE) <= DATE '{AS_OF}'
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY email, package_id ORDER BY paid_at, payment_id) AS gap FROM paid),
numbered AS (
  SELECT *, 1 + sum(CASE WHEN gap > {BREAK_DAYS} THEN 1 ELSE 0 END) OVER (
    PARTITION BY email, package_id ORDER BY paid_at, payment_id ROWS UNBOUNDED PRECEDING) AS spell FROM gaps
)
SELECT email, package_id, CAST(spell AS INTEGER) AS spell_no, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
       count(*) AS payments, coalesce(sum(amount), 0) AS revenue,
       CAST(max(CASE WHEN gap > {BREAK_DAYS} THEN gap END) AS INTEGER) AS away_days,
       CASE WHEN spell < max(spell) OVER (PARTITION BY email, package_id) THEN 'returned'
            WHEN DATE '{AS_OF}' - max(day) > {BREAK_DAYS} THEN 'lapsed' ELSE 'active' END AS state
FROM numbered GROUP BY email, package_id, spell"""

SUBSCRIBER_MOVEMENT_SQL = f"""
WITH spells AS (SELECT *, CAST(last_paid_at AS DATE) + {BREAK_DAYS + 1} AS ends FROM ({SUBSCRIPTION_BREAKS_SQL})),
months AS (
  SELECT package_id, unnest(generate_series(date_trunc('month', min(first_paid_at)), TIMESTAMP '{AS_OF}', INTERVAL 1 MONTH)) AS start
  FROM spells GROUP BY package_id
),
counted AS (
  SELECT months.package_id, start,
         count(*) FILTER (first_paid_at < start AND NOT (ends < start AND ends <= DATE '{AS_OF}')) AS opening,
         count(*) FILTER (date_trunc('month', first_paid_at) = start AND spell_no = 1) AS started,
         count(*) FILTER (date_trunc('month', first_paid_at) = start AND spell_no > 1) AS returned,
         count(*) FILTER (date_trunc('month', ends) = start AND ends <= DATE '{AS_OF}') AS lapsed
  FROM months JOIN spells USING (package_id) GROUP BY ALL
)
SELECT CAST(year(start) AS INTEGER) AS year, CAST(month(start) AS INTEGER) AS month, package_id, opening, started, returned, lapsed,
       opening + started + returned - lapsed AS closing
FROM counted WHERE opening + started + returned + lapsed > 0"""


def subscription_breaks(payments: DataFrame, days: int = BREAK_DAYS, as_of: dt.date = AS_OF) -> DataFrame:
    """One row for each spell of a subscription: payments that follow each other within ``days`` days.

    Payments are summed up by day first, which happens where they lie. A
    subscription then has no more rows than the calendar has days, so the
    search for breaks in order of time stays small even for one that holds a
    large share of all payments.
    """
    day = F.to_date("paid_at")
    paid = successful_payments(payments).where(day <= F.lit(as_of))
    per_day = paid.groupBy("email", "package_id", day.alias("day")).agg(
        F.min("paid_at").alias("first"), F.max("paid_at").alias("last"), F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    in_time = Window.partitionBy("email", "package_id").orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_time))
    broken = per_day.withColumn("away", F.when(gap > days, gap))
    spells = broken.withColumn("spell_no", (F.count("away").over(in_time) + 1).cast("int")).groupBy("email", "package_id", "spell_no").agg(
        F.min("first").alias("first_paid_at"), F.max("last").alias("last_paid_at"), F.sum("payments").alias("payments"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"), F.max("away").alias("away_days"))
    follows = F.lead("spell_no").over(Window.partitionBy("email", "package_id").orderBy("spell_no")).isNotNull()
    lapsed = F.date_diff(F.lit(as_of), F.to_date("last_paid_at")) > days
    return spells.withColumn("state", F.when(follows, "returned").when(lapsed, "lapsed").otherwise("active"))


def subscriber_movement(spells: DataFrame, days: int = BREAK_DAYS, as_of: dt.date = AS_OF) -> DataFrame:
    """Subscriptions of each package active at the start of a month, new, returned, lapsed, and active at its end.

    ``spells`` come from :func:`subscription_breaks` with the same ``days`` and
    ``as_of``. A subscription lapses on the day after the last one on which a
    payment would have continued its spell.
    """
    ends = F.date_add(F.to_date("last_paid_at"), days + 1)
    month = lambda date: F.trunc(date, "month")
    none, one = F.lit(0), F.lit(1)
    begun = spells.select("package_id", month(F.to_date("first_paid_at")).alias("start"), F.when(F.col("spell_no") == 1, one).otherwise(none).alias("started"),
                          F.when(F.col("spell_no") > 1, one).otherwise(none).alias("returned"), none.alias("lapsed"))
    ended = spells.where(ends <= F.lit(as_of)).select(
        "package_id", month(ends).alias("start"), none.alias("started"), none.alias("returned"), one.alias("lapsed"))
    moves = begun.unionByName(ended).groupBy("package_id", "start").agg(*(F.sum(c).alias(c) for c in ("started", "returned", "lapsed")))
    # A month without any move still has its row while subscriptions are active.
    until = month(F.lit(as_of))
    months = moves.groupBy("package_id").agg(F.min("start").alias("from")).select(
        "package_id", F.explode(F.sequence(F.col("from"), until, F.expr("INTERVAL 1 MONTH"))).alias("start"))
    filled = months.join(moves, ["package_id", "start"], "left").fillna(0, ["started", "returned", "lapsed"])
    so_far = Window.partitionBy("package_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("started") + F.col("returned") - F.col("lapsed")
    rows = filled.withColumn("closing", F.sum(change).over(so_far)).withColumn("opening", F.col("closing") - change)
    return rows.where("opening + started + returned + lapsed > 0").select(
        F.year("start").alias("year"), F.month("start").alias("month"), "package_id", "opening", "started", "returned", "lapsed", "closing")


def run_subscription_breaks(spark: SparkSession, root: str) -> DataFrame:
    return subscription_breaks(read_table(spark, root, "payments"))


def run_subscriber_movement(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_movement(session.materialize(subscription_breaks(read_table(spark, root, "payments")), "spells"))
