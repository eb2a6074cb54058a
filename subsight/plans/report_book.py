"""All tracker reports as one document in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import session
from subsight.operators.positions import with_position
from subsight.plans import conversions as C
from subsight.plans.conversions_sql import (
    MONTHLY_TRACKER_CONVERSIONS_SQL, MONTHLY_TRACKER_REPEATS_SQL, RESIDUAL_MONTHLY_STATS_SQL, TRACKER_REVENUE_SQL,
)
from subsight.sources.notes import exclusion_pairs
from subsight.tables import read_table

TRACKER_REPORT_BOOK_SQL = f"""
WITH book AS (
  SELECT 1 AS section, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, tracker_name AS tracker,
         payments AS number, revenue FROM ({TRACKER_REVENUE_SQL})
  UNION ALL SELECT 2, year, month, tracker, payers, revenue FROM ({MONTHLY_TRACKER_CONVERSIONS_SQL})
  UNION ALL SELECT 3, year, month, tracker, payments, revenue FROM ({MONTHLY_TRACKER_REPEATS_SQL})
  UNION ALL SELECT 4, year, month, tracker, users, revenue FROM ({RESIDUAL_MONTHLY_STATS_SQL})
)
SELECT row_number() OVER (ORDER BY section, CASE WHEN section < 4 THEN -(year * 12 + month) ELSE year * 12 + month END,
                          CASE WHEN section < 4 THEN -revenue END, tracker) AS position, * FROM book"""


def tracker_report_book(revenue: DataFrame, conversions: DataFrame, repeats: DataFrame, residual: DataFrame) -> DataFrame:
    """The four finished tracker reports as sections of one book, with each line's position in it.

    Revenue comes first, the largest on top. Monthly conversions and repeats
    follow, newest month first and then by revenue; residual payments close the
    book in order of time. Trackers break ties in code-point order. Sections
    are stacked in this order, whatever the order of their rows.
    """
    def section(number: int, report: DataFrame, tracker: str, count: str) -> DataFrame:
        year, month = (F.col(c) if c in report.columns else F.lit(None).cast("int") for c in ("year", "month"))
        return report.select(F.lit(number).alias("section"), year.alias("year"), month.alias("month"), F.col(tracker).alias("tracker"),
                             F.col(count).cast("long").alias("number"), F.col("revenue").cast(C.MONEY).alias("revenue"))

    book = (section(1, revenue, "tracker_name", "payments").unionByName(section(2, conversions, "tracker", "payers"))
            .unionByName(section(3, repeats, "tracker", "payments")).unionByName(section(4, residual, "tracker", "users")))
    month = F.col("year") * 12 + F.col("month")
    newest_first = F.col("section") < 4
    order = [F.col("section"), F.when(newest_first, -month).otherwise(month), F.when(newest_first, -F.col("revenue")), F.col("tracker")]
    # Cutting the rows into ranges looks at them twice, so the reports are finished before.
    return with_position(session.materialize(book, "report_book"), order)


def write_book(book: DataFrame, path: str) -> None:
    """Write the book as one CSV file whose lines stand in position order.

    The book has a line for each tracker and month, few enough for one file.
    """
    book.repartition(1).sortWithinPartitions("position").write.option("header", True).csv(path)


def run_tracker_report_book(spark: SparkSession, root: str) -> DataFrame:
    """The book of all tracker reports, also written as a CSV file to the shared folder."""
    session.allow_skew_splits(spark)
    installs = read_table(spark, root, "installs")
    one = session.materialize(C.one_per_payment(read_table(spark, root, "payments"), [*C.PAYMENT_ORDER, "app"]), "payments")
    staged = session.materialize(C.payment_stages(one, materialize=False, unique=True), "stages")
    residual = C.residual_payments(one, installs, exclusion_pairs(read_table(spark, root, "exclusion_notes"), "team.example"), unique=True)
    book = session.materialize(tracker_report_book(
        C.tracker_revenue(one, installs, unique=True), C.monthly_tracker_conversions(staged, installs),
        C.monthly_tracker_repeats(staged, installs), C.residual_monthly_stats(residual)), "tracker_report_book")
    write_book(book, f"{session.run_dir(spark, 'tracker_report_book')}/book.csv")
    return book
