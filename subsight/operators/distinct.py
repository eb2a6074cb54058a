"""Distinct counts for very large histories.

``approx_distinct`` summarises the distinct values of a column per group in a
theta sketch, which Spark builds per partition and merges, so no group is ever
gathered in one place. A sketch keeps up to ``2**size`` hashed values; a group
with fewer is counted exactly, in the same single pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Estimates beyond 8,192 values have a standard error of 1.1 %.
SKETCH_SIZE = 13


def distinct_sketch(column: str, size: int = SKETCH_SIZE) -> Column:
    """Aggregate: a theta sketch of the column's distinct non-null values."""
    # Sketches pass over empty texts, which are values like any other here.
    return F.theta_sketch_agg(F.concat(F.lit("="), F.col(column).cast("string")), size)


def approx_distinct(rows: DataFrame, keys: Sequence[str], column: str, out: str = "estimate", size: int = SKETCH_SIZE,
                    extra_aggs: Sequence = ()) -> DataFrame:
    """Per group: an estimate of distinct non-null ``column`` values (exact for small groups)."""
    counted = rows.groupBy(*keys).agg(distinct_sketch(column, size).alias("_sketch"), *extra_aggs)
    return counted.withColumn(out, F.theta_sketch_estimate("_sketch").cast("double")).drop("_sketch")
