"""Session helpers: partition sizing, the shared folder and write-once intermediates."""

from __future__ import annotations

from subsight import session
from tests.compare import spark_rows


def test_shuffle_partitions_for():
    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(100 * (1 << 40)) == 409600
    assert session.shuffle_partitions_for(300 << 20, target_bytes=256 << 20) == 8


def test_shared_dir_is_the_sessions_checkpoint_folder(spark):
    assert session.shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = session.run_dir(spark, "job"), session.run_dir(spark, "job")
    assert a != b and a.startswith(session.shared_dir(spark))


def test_materialize_round_trip(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    stored = session.materialize(df, "unit")
    assert spark_rows(stored) == spark_rows(df)
    assert "FileScan parquet" in stored._jdf.queryExecution().executedPlan().toString()
