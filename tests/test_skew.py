"""A subscription holding a third of all rows: the classifier's joins are split, results unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from subsight.operators.stages import classify_payments
from tests.test_classifier import model

# Small thresholds so adaptive execution treats the hot subscription's
# partition as skewed at test size, and sort-merge joins instead of broadcasts.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def history(spark, n_hot=30000, n_cold=3000, per=20):
    """A made-up payment history: one subscription holds a third of all rows."""
    i = F.col("id")
    hot = i < n_hot
    return spark.range(n_hot + n_cold * per).select(
        F.format_string("p%08d", i).alias("payment_id"),
        F.when(hot, F.lit("hot@example.com"))
         .otherwise(F.format_string("u%d@example.com", ((i - n_hot) / per).cast("long"))).alias("email"),
        F.lit(1).cast("long").alias("package_id"),
        (F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), i % 1000)).alias("paid_at"),
        F.when(i % 7 == 0, F.lit("Первичный")).otherwise(F.lit("Автоплатеж")).alias("payment_type"),
        F.when(i % 11 == 3, F.lit(1)).otherwise(F.lit(0)).alias("promo"))


def test_hot_subscription_join_is_split(spark):
    df = history(spark)
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        out = classify_payments(df, "after_promo")
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    hot = sorted((r for r in rows if r["email"] == "hot@example.com"), key=lambda r: (r["paid_at"], r["payment_id"]))
    want = model([(r["promo"], r["payment_type"]) for r in hot], "after_promo")
    assert [r["stage"] for r in hot] == want
    plain = {r["payment_id"]: r["stage"] for r in classify_payments(df, "after_promo").collect()}
    assert plain == {r["payment_id"]: r["stage"] for r in rows}
