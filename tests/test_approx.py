"""Approximate payer counts against exact counts of the same groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from subsight.operators.distinct import approx_distinct
from subsight.plans.conversions import weekly_payers_approx


def _check(est, exact, keys):
    j = est.join(exact, keys)
    rows = j.select("estimate", "exact").collect()
    assert rows
    errors = [abs(r["estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r["estimate"] == r["exact"] for r in rows if r["exact"] <= 100)


def test_large_and_small_groups(spark):
    # Made-up groups: sizes from 1 to 20,000 distinct values, values repeated.
    sizes = [1, 5, 80, 100, 101, 150, 1000, 5000, 20000]
    df = spark.range(0, 40000).select(
        F.explode(F.array(*[F.lit(i) for i in range(len(sizes))])).alias("g"), F.col("id"))
    df = df.join(spark.createDataFrame(list(enumerate(sizes)), "g int, size int"), "g")
    df = df.filter(F.col("id") < F.col("size") * 2).select("g", (F.col("id") % F.col("size")).alias("v"))
    est = approx_distinct(df, ["g"], "v")
    exact = df.groupBy("g").agg(F.count_distinct("v").alias("exact"))
    _check(est, exact, ["g"])


def test_weekly_payers_against_exact(spark, sf01):
    payments = spark.read.parquet(f"{sf01}/payments.parquet")
    est = weekly_payers_approx(payments).withColumnRenamed("payers_estimate", "estimate")
    from subsight.plans.conversions import successful_payments, with_iso_week
    ok = with_iso_week(successful_payments(payments).filter(F.col("paid_at").isNotNull()))
    exact = ok.groupBy("iso_year", "iso_week", "package_id").agg(F.count_distinct("email").alias("exact"))
    _check(est, exact, ["iso_year", "iso_week", "package_id"])
