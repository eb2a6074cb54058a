"""Attribute payments to install trackers by device.

The install export has one row per install; a device (``profile_id``) can
appear several times with different trackers, and tracker texts such as
``null`` mean a missing tracker. Two attribution modes exist:

* first install per device (``install_map``): one tracker per device;
* every install row (``install_copies``): a device with k install rows gives k
  rows. The install side is first reduced to one row per (device, tracker)
  with its number of copies, so the join carries a weight instead of
  multiplying identical rows; callers expand or weight as their report needs.

Matching is exact text equality; a null device never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.text import UNKNOWN, null_tokens


def clean_installs(installs: DataFrame) -> DataFrame:
    """Installs with null-token trackers as null and null profiles dropped."""
    return (installs
            .withColumn("tracker_name", null_tokens("tracker_name"))
            .filter(F.col("profile_id").isNotNull()))


def install_map(installs: DataFrame) -> DataFrame:
    """One row per profile: tracker of its first install (smallest ``row_no``).

    Columns: profile_id, tracker_name, install_rows, trackers.
    """
    clean = clean_installs(installs)
    first = F.min(F.struct("row_no", "tracker_name")).alias("_first")
    return (clean.groupBy("profile_id")
            .agg(first, F.count(F.lit(1)).alias("install_rows"),
                 F.count_distinct("tracker_name").alias("trackers"))
            .select("profile_id", F.col("_first.tracker_name").alias("tracker_name"),
                    "install_rows", "trackers"))


def install_copies(installs: DataFrame) -> DataFrame:
    """One row per (profile, tracker) with ``copies``, the number of install rows."""
    return (clean_installs(installs)
            .groupBy("profile_id", "tracker_name")
            .agg(F.count(F.lit(1)).alias("copies")))


def attribute_first(payments: DataFrame, installs: DataFrame, tracker_col: str = "tracker",
                    fill: str | None = UNKNOWN, how: str = "left") -> DataFrame:
    """Payments with the tracker of their device's first install.

    ``fill`` replaces a missing tracker (unmatched or null); ``how='inner'``
    keeps matched payments only.
    """
    m = install_map(installs).select(F.col("profile_id").alias("_pid"),
                                     F.col("tracker_name").alias("_tn"))
    joined = payments.join(m, payments["device_id"] == m["_pid"], how)
    tracker = F.col("_tn") if fill is None else F.coalesce(F.col("_tn"), F.lit(fill))
    return joined.withColumn(tracker_col, tracker).drop("_pid", "_tn")


def attribute_all(payments: DataFrame, installs: DataFrame, tracker_col: str = "tracker",
                  fill: str | None = UNKNOWN, weight_col: str = "copies") -> DataFrame:
    """Payments with every matching install's tracker, one row per distinct tracker.

    ``weight_col`` holds how many install rows share that tracker (1 for an
    unmatched payment), so sums and counts over the fan-out are weighted
    rather than materialised.
    """
    c = install_copies(installs).select(F.col("profile_id").alias("_pid"),
                                        F.col("tracker_name").alias("_tn"),
                                        F.col("copies").alias("_copies"))
    joined = payments.join(c, payments["device_id"] == c["_pid"], "left")
    tracker = F.col("_tn") if fill is None else F.coalesce(F.col("_tn"), F.lit(fill))
    return (joined.withColumn(tracker_col, tracker)
            .withColumn(weight_col, F.coalesce(F.col("_copies"), F.lit(1)).cast("long"))
            .drop("_pid", "_tn", "_copies"))


def expand_copies(df: DataFrame, weight_col: str = "copies") -> DataFrame:
    """One row per install copy: repeat each row ``weight_col`` times."""
    return (df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col(weight_col).cast("int"))))
            .drop("_rep", weight_col))
