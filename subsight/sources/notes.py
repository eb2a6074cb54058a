"""Test-account pairs from the hand-kept note lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.text import pair_pattern
from subsight.tables import read_table

DEFAULT_DOMAIN = "team.example"


def exclusion_pairs(notes: DataFrame, domain: str = DEFAULT_DOMAIN, line_col: str = "line") -> DataFrame:
    """Distinct ``(email, device_id)`` pairs for one mail domain.

    Every non-overlapping ``email — hexid`` match of a line counts, left to
    right; lines without a match give nothing.
    """
    pattern = F.lit(pair_pattern(domain))
    emails = F.regexp_extract_all(F.col(line_col), pattern, F.lit(1))
    devices = F.regexp_extract_all(F.col(line_col), pattern, F.lit(2))
    pairs = notes.select(F.explode(F.arrays_zip(emails.alias("email"), devices.alias("device_id"))).alias("p"))
    return pairs.select(F.col("p.email").alias("email"), F.col("p.device_id").alias("device_id")).distinct()


def read_exclusion_text(spark: SparkSession, path: str) -> DataFrame:
    """Note lines from plain text files, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def run_exclusion_pairs(spark: SparkSession, root: str) -> DataFrame:
    return exclusion_pairs(read_table(spark, root, "exclusion_notes"))
