"""Spark session settings and shared scratch locations for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. Adaptive execution re-plans joins at run
#: time (broadcasting a side only once its measured size is small), coalesces
#: small shuffle partitions and splits skewed join partitions. The skew split
#: is forced even where it adds a shuffle, because a hot subscription or device
#: can hold a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """A shuffle partition count that gives about ``target_bytes`` per partition.

    Adaptive execution coalesces partitions that turn out small, so erring
    high is cheap; erring low makes tasks spill.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(app_name: str = "subsight", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session without one gets its own
    temporary folder; a cluster session without one is a configuration error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="subsight-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/subsight/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    This cuts the lineage (later steps and a lost executor restart from the
    stored files) and computes the plan exactly once; a reliable RDD
    checkpoint of an uncached plan would compute it twice.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def allow_skew_splits(spark: SparkSession) -> None:
    """Let adaptive execution split skewed join partitions even where that adds a shuffle.

    The classifier's first join-back feeds an aggregation on the same keys;
    without this setting a hot subscription's partition would not be split
    there. The added shuffle moves partial aggregates only.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
